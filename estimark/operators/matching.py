"""Nearest-neighbour matching on a scalar score as a distributed two-sided as-of join.

For every treated row we need the control with the nearest score: the last
control at or below the treated score and the first control at or above it.
A window over one global ordering would put every row in a single task, so
the scan is split into score buckets with roughly equal row counts
(approximate quantile edges, then MLlib's ``Bucketizer``).  Inside a bucket
running windows carry the last control at or below (and, scanning
downwards, at or above) each row; a small
per-bucket table carries candidates across bucket boundaries.  Work per
task is one bucket, and the only driver-side state is the bucket edges.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 200_000


def score_buckets(df: DataFrame, score: str, rows_per_bucket: int = ROWS_PER_BUCKET,
                  out: str = "__bucket") -> DataFrame:
    """Add an order-preserving bucket id of ``score`` with about ``rows_per_bucket`` rows each."""
    n = df.count()
    nb = max(1, min(10_000, n // rows_per_bucket))
    if nb == 1:
        return df.withColumn(out, F.lit(0.0))
    probs = [i / nb for i in range(1, nb)]
    edges = df.agg(F.percentile_approx(F.col(score), probs, 10_000).alias("q")).first()["q"]
    splits = [-float("inf")]
    for e in edges:
        if e is not None and e > splits[-1]:
            splits.append(float(e))
    splits.append(float("inf"))
    tmp = "__score_for_bucket"
    b = Bucketizer(splits=splits, inputCol=tmp, outputCol=out, handleInvalid="keep")
    return b.transform(df.withColumn(tmp, F.col(score).cast("double"))).drop(tmp)


def nearest_match(df: DataFrame, id_col: str, treat: str, score: str, caliper: float | None = None,
                  extra: Sequence[str] = (), rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Match each treated row (``treat`` = 1) to the control with the nearest ``score``.

    Matching is with replacement; equal distances (and equal scores) go to
    the lower control id; pairs farther apart than ``caliper`` are dropped.
    Output: ``id_col``, ``match_id``, ``distance`` and, for each column in
    ``extra``, the treated value and ``match_<col>``.
    """
    base = df.where(F.col(score).isNotNull() & F.col(treat).isin(0, 1)) \
        .select(F.col(id_col).alias("__id"), F.col(treat).alias("__t"), F.col(score).cast("double").alias("__s"),
                *[F.col(c) for c in extra])
    b = score_buckets(base, "__s", rows_per_bucket)
    ctrl = F.when(F.col("__t") == 0, F.struct(F.col("__s").alias("s"), F.col("__id").alias("id"),
                                              *[F.col(c).alias(c) for c in extra]))
    # below: highest score <= treated score, lowest id among equal scores (controls sort before treated)
    w_below = Window.partitionBy("__bucket").orderBy(F.col("__s"), F.col("__t"), F.col("__id").desc()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # above: lowest score >= treated score, lowest id among equal scores; scanned in descending
    # order as a running frame (a frame that runs to the end of the partition would be
    # recomputed for every row)
    w_above = Window.partitionBy("__bucket").orderBy(F.col("__s").desc(), F.col("__t"), F.col("__id").desc()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    scanned = b.withColumn("__ctrl", ctrl) \
        .withColumn("__below", F.last("__ctrl", ignorenulls=True).over(w_below)) \
        .withColumn("__above", F.last("__ctrl", ignorenulls=True).over(w_above))
    # candidates that lie in other buckets: per bucket, its extreme controls
    ends = b.where(F.col("__t") == 0).groupBy("__bucket").agg(
        F.max_by(F.struct(F.col("__s").alias("s"), F.col("__id").alias("id"), *[F.col(c).alias(c) for c in extra]),
                 F.struct(F.col("__s"), -F.col("__id"))).alias("__hi"),
        F.min_by(F.struct(F.col("__s").alias("s"), F.col("__id").alias("id"), *[F.col(c).alias(c) for c in extra]),
                 F.struct(F.col("__s"), F.col("__id"))).alias("__lo"))
    buckets = b.select("__bucket").distinct().join(ends, "__bucket", "left")
    wb_prev = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    wb_next = Window.orderBy(F.col("__bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
    carry = buckets.select("__bucket",
                           F.last("__hi", ignorenulls=True).over(wb_prev).alias("__prev_hi"),
                           F.last("__lo", ignorenulls=True).over(wb_next).alias("__next_lo"))
    treated = scanned.where(F.col("__t") == 1).join(carry, "__bucket", "left")
    below = F.coalesce(F.col("__below"), F.col("__prev_hi"))
    above = F.coalesce(F.col("__above"), F.col("__next_lo"))
    t = treated.select("__id", "__s", *[F.col(c) for c in extra], below.alias("__b"), above.alias("__a"))
    db = F.col("__s") - F.col("__b.s")
    da = F.col("__a.s") - F.col("__s")
    pick_below = F.col("__a").isNull() | (F.col("__b").isNotNull() & (
        (db < da) | ((db == da) & (F.col("__b.id") <= F.col("__a.id")))))
    best = F.when(pick_below, F.col("__b")).otherwise(F.col("__a"))
    m = t.select("__id", "__s", *[F.col(c) for c in extra], best.alias("__m")).where(F.col("__m").isNotNull())
    m = m.withColumn("distance", F.abs(F.col("__s") - F.col("__m.s")))
    if caliper is not None:
        m = m.where(F.col("distance") <= F.lit(float(caliper)))
    return m.select(F.col("__id").alias(id_col), F.col("__m.id").alias("match_id"), "distance",
                    *[F.col(c) for c in extra], *[F.col(f"__m.{c}").alias(f"match_{c}") for c in extra])
