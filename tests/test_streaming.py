import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from estimark.sources.tables import read_table
from estimark.streaming import jobs as J


def _split(src_file, out_dir, parts, order_col):
    """Write the table as several files in arrival order, to be streamed one file per batch."""
    t = pq.read_table(src_file).sort_by(order_col)
    os.makedirs(out_dir, exist_ok=True)
    n = t.num_rows
    paths = []
    for i in range(parts):
        chunk = t.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        p = os.path.join(out_dir, f"part-{i:03d}.parquet")
        paths.append((p, chunk))
    return paths


def _write(paths, upto):
    for p, chunk in paths[:upto]:
        if not os.path.exists(p):
            pq.write_table(chunk, p)


@pytest.fixture()
def run_dir(tmp_path):
    return str(tmp_path)


def test_ratings_upsert_restart_equals_batch(spark, odd, run_dir):
    src = os.path.join(run_dir, "in", "movie_ratings.parquet")
    parts = _split(os.path.join(odd, "movie_ratings.parquet"), src, 4, "ingested_at")
    out = os.path.join(run_dir, "out")
    _write(parts, 2)
    for q in J.start_ratings_upsert(spark, os.path.join(run_dir, "in"), out, files_per_trigger=1):
        q.awaitTermination()
    J.publish_current_ratings(spark, out)
    _write(parts, 4)
    for q in J.start_ratings_upsert(spark, os.path.join(run_dir, "in"), out, files_per_trigger=1):
        q.awaitTermination()
    got = {(r.user_id, r.movie_id): (r.rating, r.rated_at) for r in J.read_current_ratings(spark, out).collect()}
    raw = read_table(spark, odd, "movie_ratings").where(F.col("rating").isin(*J.VALID_RATINGS))
    best = raw.groupBy("user_id", "movie_id").agg(F.max(F.struct("rated_at", "ingested_at", "rating")).alias("b"))
    expect = {(r.user_id, r.movie_id): (r.b.rating, r.b.rated_at) for r in best.collect()}
    assert got == expect
    q = spark.read.parquet(os.path.join(out, "quarantine"))
    n_bad = read_table(spark, odd, "movie_ratings").where(
        ~F.coalesce(F.col("rating").isin(*J.VALID_RATINGS), F.lit(False))).count()
    assert q.count() == n_bad


def test_exposure_ingest_restart_no_loss_no_repeat(spark, odd, run_dir):
    src = os.path.join(run_dir, "in", "ab_exposures.parquet")
    parts = _split(os.path.join(odd, "ab_exposures.parquet"), src, 3, "logged_at")
    out = os.path.join(run_dir, "out")
    _write(parts, 1)
    J.start_exposures_ingest(spark, os.path.join(run_dir, "in"), out, files_per_trigger=1).awaitTermination()
    _write(parts, 3)
    J.start_exposures_ingest(spark, os.path.join(run_dir, "in"), out, files_per_trigger=1).awaitTermination()
    got = J.read_exposures(spark, out)
    logged = read_table(spark, odd, "ab_exposures")
    raw = logged.dropDuplicates().withColumn("segment", F.lower(F.trim("segment")))
    assert got.count() == raw.count()
    assert got.exceptAll(raw.select(*got.columns)).count() == 0
    counts = J.read_repeats(spark, out).agg(F.sum("n_read"), F.sum("n_repeats")).first()
    assert tuple(counts) == (logged.count(), logged.count() - raw.count())


def test_interrupted_batch_is_replaced_and_late_repeats_are_found(spark, run_dir):
    """Rows made up for the test: one repeated a year late, one with only nulls, and a batch that runs twice."""
    schema = J.SCHEMAS["movie_ratings"]
    day = dt.datetime(2023, 1, 5)
    first = [(1, 1, 4.0, day, day), (None, None, None, None, None), (1, 1, 4.0, day, day)]
    late = [(1, 1, 4.0, day, day), (None, None, None, None, None), (2, 1, 3.0, day - dt.timedelta(days=400), day)]
    log = os.path.join(run_dir, "log")

    def add(rows, batch_id):
        return J.add_to_log(spark.createDataFrame(rows, schema), batch_id, log, "movie_ratings", "rated_at").count()

    assert add(first, 0) == 2
    assert add(late[:1] + late[2:], 1) == 1
    assert add(late, 1) == 1
    assert J.read_batches(spark, log, J.log_schema("movie_ratings")).count() == 3


@pytest.mark.parametrize("order", ["ascending", "descending"])
def test_title_stats_equals_batch_in_any_order(spark, odd, run_dir, order):
    """Newest rows first means that most rows arrive years late."""
    src = os.path.join(run_dir, "in", "movie_ratings.parquet")
    _write(_split(os.path.join(odd, "movie_ratings.parquet"), src, 3, [("rated_at", order)]), 3)
    out = os.path.join(run_dir, "out")
    J.start_title_stats(spark, os.path.join(run_dir, "in"), out, files_per_trigger=1).awaitTermination()
    got = {(r.movie_id, r.month): (r.n_events, r.mean_rating, r.last_ingested_at)
           for r in J.read_title_stats(spark, out).collect()}
    raw = read_table(spark, odd, "movie_ratings").dropDuplicates().where(F.col("rating").isin(*J.VALID_RATINGS))
    exp = raw.groupBy("movie_id", F.to_date(F.date_trunc("month", "rated_at")).alias("m")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean"), F.max("ingested_at").alias("last")).collect()
    assert got == {(r.movie_id, r.m): (r.n, r.mean, r.last) for r in exp}


def test_posterior_last_day_is_pooled(spark, sf001):
    res = J.experiment_stream_posterior(spark, sf001)
    from pyspark.sql import Window
    last = res.withColumn("r", F.row_number().over(Window.partitionBy("experiment", "variant").orderBy(F.desc("day")))) \
        .where("r = 1").collect()
    raw = read_table(spark, sf001, "ab_exposures").dropDuplicates().where(F.col("value").isNotNull())
    pooled = {(r.experiment, r.variant): (r.n, r.s) for r in raw.groupBy("experiment", "variant").agg(
        F.count(F.lit(1)).alias("n"), F.sum("value").alias("s")).collect()}
    for r in last:
        n, s = pooled[(r.experiment, r.variant)]
        prec = 1 / 100 ** 2 + n / 50 ** 2
        assert r.n_cum == n
        assert abs(r.post_mean - (s / 50 ** 2) / prec) < 1e-9
