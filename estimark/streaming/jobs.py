"""Structured Streaming jobs over the exposure log and the rating feed.

Each job reads its table folder as a file stream with a declared schema.  A
micro-batch only ever writes its own folder ``batch=<id>`` of a table:

* a *log* holds every distinct row once.  A batch's rows are compared with the
  earlier batches over the span of time that they cover, so a repeated row is
  found and a new one kept however late it arrives;
* a *change table* holds one partial result per key and batch (counts and sums,
  or the latest score).  Readers combine the partial results of a key, which
  gives the same table for any order or size of batches.

A batch that fails half-way is run again under the same id and replaces its own
folder, so nothing is lost or counted twice and no earlier file is ever
rewritten.  Every run also condenses the rating changes into a new version of
the current-ratings table; readers use the newest finished version.

The registered query functions run the stream to the end of the available
input (``availableNow``) and return the resulting table.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estimark.session import checkpoint_dir
from estimark.sources.tables import SCHEMAS

VALID_RATINGS = [x / 2 for x in range(1, 11)]
EDGE_SPACE = r"^\s+|\s+$"
CHANGES = "user_id long, movie_id long, rated_at timestamp, ingested_at timestamp, rating double, batch long"
TITLE_MONTHS = "movie_id long, month date, n_events long, sum_rating double, last_ingested_at timestamp, batch long"
DAILY_SPEND = "experiment string, variant string, day date, n long, s double, batch long"


def stream_table(spark: SparkSession, data_dir: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over ``<data_dir>/<name>.parquet`` (or a folder of such files) with the declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    single = os.path.join(data_dir, f"{name}.parquet")
    if os.path.isfile(single):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
    return reader.parquet(single if os.path.isdir(single) else data_dir)


def new_run_dir(spark: SparkSession, name: str) -> str:
    return os.path.join(checkpoint_dir(spark), "streams", f"{name}-{uuid.uuid4().hex[:12]}")


def _matches(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that fit a glob pattern, on whatever file system it names."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return [f.getPath().toString() for f in found or []]


def write_batch(rows: DataFrame, table: str, batch_id: int) -> None:
    """Write a micro-batch's rows of a table, in place of what an interrupted run of the same batch left."""
    rows.write.mode("overwrite").parquet(os.path.join(table, f"batch={batch_id}"))


def read_batches(spark: SparkSession, table: str, schema: T.StructType | str) -> DataFrame:
    """All batches of a table; no rows if none was written yet."""
    if not _matches(spark, os.path.join(table, "batch=*")):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(table)


def log_schema(name: str) -> T.StructType:
    return T.StructType(SCHEMAS[name].fields + [T.StructField("batch", T.LongType())])


def add_to_log(batch: DataFrame, batch_id: int, table: str, name: str, time_col: str) -> DataFrame:
    """Append the batch's rows that no earlier batch held to a log of distinct rows; return those rows.

    Equal rows share ``time_col``, so only files of the log that overlap the
    batch's span of it are read back: few while rows arrive roughly in order,
    more for a batch with late rows.
    """
    spark, cols = batch.sparkSession, SCHEMAS[name].names
    rows, time = batch.select(*cols).distinct(), F.col(time_col)
    span = batch.agg(F.unix_micros(F.min(time)), F.unix_micros(F.max(time))).first()
    first, last = [F.timestamp_micros(F.lit(t).cast("long")) for t in span]
    seen = read_batches(spark, table, log_schema(name)).where(
        (F.col("batch") < batch_id) & (time.between(first, last) | time.isNull()))
    equal = [rows[c].eqNullSafe(seen[c]) for c in cols]
    write_batch(rows.join(seen, equal, "left_anti"), table, batch_id)
    return read_batches(spark, table, log_schema(name)).where(F.col("batch") == batch_id).select(*cols)


def _start(src: DataFrame, out_dir: str, name: str, handle: Callable[[DataFrame, int], None]):
    return src.writeStream.foreachBatch(handle) \
        .option("checkpointLocation", os.path.join(out_dir, "_checkpoints", name)) \
        .trigger(availableNow=True).start()


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ----------------------------------------------------------------------------- exposures
def start_exposures_ingest(spark: SparkSession, data_dir: str, out_dir: str, files_per_trigger: int | None = None):
    """Start the de-duplicating exposure ingest; returns the streaming query."""
    log, repeats = os.path.join(out_dir, "exposures"), os.path.join(out_dir, "repeats")

    def ingest(batch: DataFrame, batch_id: int) -> None:
        new = add_to_log(batch, batch_id, log, "ab_exposures", "logged_at")
        counts = batch.agg(F.count("*").alias("n_read")).join(new.agg(F.count("*").alias("n_new")))
        write_batch(counts.select("n_read", (F.col("n_read") - F.col("n_new")).alias("n_repeats")), repeats, batch_id)

    return _start(stream_table(spark, data_dir, "ab_exposures", files_per_trigger), out_dir, "exposures", ingest)


def read_exposures(spark: SparkSession, out_dir: str) -> DataFrame:
    """Clean exposures: every distinct logged row once, device text in lower case without edge white space."""
    rows = read_batches(spark, os.path.join(out_dir, "exposures"), log_schema("ab_exposures"))
    return rows.withColumn("segment", F.lower(F.regexp_replace("segment", EDGE_SPACE, ""))) \
        .select(*SCHEMAS["ab_exposures"].names)


def read_repeats(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows read and repeated rows dropped per micro-batch."""
    return read_batches(spark, os.path.join(out_dir, "repeats"), "n_read long, n_repeats long, batch long")


def exposures_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the exposure log once through the ingest and return the clean exposure table."""
    out = new_run_dir(spark, "exposures")
    _run(start_exposures_ingest(spark, data_dir, out))
    return read_exposures(spark, out)


# ----------------------------------------------------------------------------- ratings
def _valid_rating():
    return F.coalesce(F.col("rating").isin(*VALID_RATINGS), F.lit(False))


def latest_scores(rows: DataFrame) -> DataFrame:
    """Per user and title the score rated last (ties: the later arrival, then the higher score)."""
    return rows.groupBy("user_id", "movie_id").agg(F.max(F.struct("rated_at", "ingested_at", "rating")).alias("last")) \
        .select("user_id", "movie_id", "last.*")


def start_ratings_upsert(spark: SparkSession, data_dir: str, out_dir: str, files_per_trigger: int | None = None):
    """Start the quarantine and the current-ratings queries; returns both."""
    src = stream_table(spark, data_dir, "movie_ratings", files_per_trigger)
    quarantine = src.where(~_valid_rating()) \
        .withColumn("reason", F.lit("invalid rating")) \
        .writeStream.format("parquet").outputMode("append") \
        .option("path", os.path.join(out_dir, "quarantine")) \
        .option("checkpointLocation", os.path.join(out_dir, "_checkpoints", "quarantine")) \
        .trigger(availableNow=True).start()
    changes = os.path.join(out_dir, "rating_changes")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_batch(latest_scores(batch), changes, batch_id)

    return quarantine, _start(src.where(_valid_rating()), out_dir, "current", upsert)


def _newest_version(spark: SparkSession, out_dir: str) -> tuple[int, str] | None:
    """Last batch contained in the newest finished version of the current-ratings table, and its folder."""
    done = [os.path.dirname(p) for p in _matches(spark, os.path.join(out_dir, "current_ratings", "upto=*", "_SUCCESS"))]
    return max(((int(p.rsplit("=", 1)[1]), p) for p in done), default=None)


def read_current_ratings(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest version of the current-ratings table with all later changes merged in."""
    changes = read_batches(spark, os.path.join(out_dir, "rating_changes"), CHANGES)
    version = _newest_version(spark, out_dir)
    if version is None:
        return latest_scores(changes)
    upto, path = version
    later = changes.where(F.col("batch") > upto).drop("batch")
    return latest_scores(spark.read.schema(CHANGES).parquet(path).drop("batch").unionByName(later))


def publish_current_ratings(spark: SparkSession, out_dir: str) -> None:
    """Write the merged ratings as a new version; older versions stay until the owner of the table expires them.

    Run it while the stream is stopped: every change written so far then belongs to a finished batch.
    """
    batches = [int(p.rsplit("=", 1)[1]) for p in _matches(spark, os.path.join(out_dir, "rating_changes", "batch=*"))]
    version = _newest_version(spark, out_dir)
    if batches and (version is None or version[0] < max(batches)):
        read_current_ratings(spark, out_dir).write.mode("overwrite") \
            .parquet(os.path.join(out_dir, "current_ratings", f"upto={max(batches)}"))


def ratings_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the rating feed through quarantine and upsert; return the current-ratings table."""
    out = new_run_dir(spark, "ratings")
    for q in start_ratings_upsert(spark, data_dir, out):
        _run(q)
    publish_current_ratings(spark, out)
    return read_current_ratings(spark, out).select("user_id", "movie_id", "rating", "rated_at")


def start_title_stats(spark: SparkSession, data_dir: str, out_dir: str, files_per_trigger: int | None = None):
    """Start the counts of distinct valid ratings per title and month; returns the streaming query."""
    log, table = os.path.join(out_dir, "events"), os.path.join(out_dir, "title_stats")

    def update(batch: DataFrame, batch_id: int) -> None:
        new = add_to_log(batch, batch_id, log, "movie_ratings", "rated_at")
        write_batch(new.groupBy("movie_id", F.to_date(F.date_trunc("month", "rated_at")).alias("month")).agg(
            F.count("*").alias("n_events"), F.sum("rating").alias("sum_rating"),
            F.max("ingested_at").alias("last_ingested_at")), table, batch_id)

    src = stream_table(spark, data_dir, "movie_ratings", files_per_trigger).where(_valid_rating())
    return _start(src, out_dir, "title_stats", update)


def read_title_stats(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per title and month of rating: number of events, mean score and last arrival."""
    parts = read_batches(spark, os.path.join(out_dir, "title_stats"), TITLE_MONTHS)
    return parts.groupBy("movie_id", "month").agg(
        F.sum("n_events").alias("n_events"), (F.sum("sum_rating") / F.sum("n_events")).alias("mean_rating"),
        F.max("last_ingested_at").alias("last_ingested_at"))


def ratings_stream_title_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per title and calendar month of rating: valid events, mean score and last arrival."""
    out = new_run_dir(spark, "title_stats")
    _run(start_title_stats(spark, data_dir, out))
    return read_title_stats(spark, out)


# ----------------------------------------------------------------------------- posterior
SIGMA, PRIOR_MEAN, PRIOR_SD = 50.0, 0.0, 100.0


def start_posterior(spark: SparkSession, data_dir: str, out_dir: str, files_per_trigger: int | None = None):
    """Start the sums of spend per experiment, variant and day of assignment; returns the streaming query."""
    log, table = os.path.join(out_dir, "exposures"), os.path.join(out_dir, "daily")

    def update(batch: DataFrame, batch_id: int) -> None:
        new = add_to_log(batch, batch_id, log, "ab_exposures", "logged_at")
        write_batch(new.groupBy("experiment", "variant", F.to_date("assigned_at").alias("day")).agg(
            F.count("*").alias("n"), F.sum("value").alias("s")), table, batch_id)

    src = stream_table(spark, data_dir, "ab_exposures", files_per_trigger).where(F.col("value").isNotNull())
    return _start(src, out_dir, "daily", update)


def read_posterior(spark: SparkSession, out_dir: str) -> DataFrame:
    """Cumulative normal-normal posterior of mean spend per experiment, variant and day."""
    daily = read_batches(spark, os.path.join(out_dir, "daily"), DAILY_SPEND) \
        .groupBy("experiment", "variant", "day").agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    w = Window.partitionBy("experiment", "variant").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    c = daily.select("experiment", "variant", "day", F.sum("n").over(w).alias("n_cum"), F.sum("s").over(w).alias("s_cum"))
    prec = 1 / PRIOR_SD ** 2 + F.col("n_cum") / SIGMA ** 2
    return c.select("experiment", "variant", "day", "n_cum",
                    ((PRIOR_MEAN / PRIOR_SD ** 2 + F.col("s_cum") / SIGMA ** 2) / prec).alias("post_mean"),
                    (1 / F.sqrt(prec)).alias("post_sd"))


def experiment_stream_posterior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream exposures into per-day sums and return the day-by-day cumulative posterior."""
    out = new_run_dir(spark, "posterior")
    _run(start_posterior(spark, data_dir, out))
    return read_posterior(spark, out)
