"""Prediction intervals for earnings from residuals of persons that the fit left out."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estimark.operators import linear as L
from estimark.operators.scan import value_at_rank
from estimark.plans.earnings import TERMS, earnings_design, interval_coverage

FOLDS = 5


def fits_without_each_fold(d: DataFrame, y: str, x: list[str], fold: str = "fold") -> dict[int, np.ndarray]:
    """Least-squares coefficients of ``y`` on ``x`` over all rows outside each fold, from one pass."""
    sums = {key[0]: (n, m) for key, (n, _, m) in L.collect_cross_products(d, x + [y], [fold]).items()}
    out = {}
    for left_out in sums:
        m = sum(part for f, (_, part) in sums.items() if f != left_out)
        if np.ndim(m):
            out[left_out] = L.safe_inverse(m[:-1, :-1])[0] @ m[:-1, -1]
    return out


def rank_among_shifted(shifts: np.ndarray, values: list[np.ndarray], counts: list[np.ndarray], below: np.ndarray,
                       rank: int) -> np.ndarray:
    """Per row of ``shifts``, the ``rank``-th smallest of all ``shifts[:, k] + values[k]``.

    ``values[k]`` ascends and holds each value once, ``counts[k]`` says how often it occurs, and ``below[k]`` how many
    smaller ones were left away.  The rank is searched by halving the range and adding up counts.
    """
    sums = [np.append(b, b + np.cumsum(n)) for b, n in zip(below, counts)]
    least = [v[0] if len(v) else np.inf for v in values]
    most = [v[-1] if len(v) else -np.inf for v in values]
    low, high = (shifts + least).min(axis=1), (shifts + most).max(axis=1)
    low = low - 1e-9 * np.maximum(1, np.abs(low))
    high = high + 1e-9 * np.maximum(1, np.abs(high))
    while True:
        middle = (low + high) / 2
        open_ = (middle > low) & (middle < high)
        if not open_.any():
            break
        n = sum(s[np.searchsorted(v, middle - shifts[:, k], "right")] for k, (v, s) in enumerate(zip(values, sums)))
        high, low = np.where(open_ & (n >= rank), middle, high), np.where(open_ & (n < rank), middle, low)
    return high


def earnings_cross_conformal_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """95% earnings intervals from five fits, each judged by the persons of the fold that it left out (jackknife+).

    Persons with ids divisible by 5 are predicted.  The ends are order statistics over all other persons of the fit
    without their fold, less or plus their own miss.  Fits differ little, so only misses near one order statistic can
    decide; their number grows with the square root of the persons, and each task gets them.
    """
    d = earnings_design(spark, data_dir)
    fold = F.when(F.col("person_id") % FOLDS == 0, -1).otherwise(F.floor(F.col("person_id") % 25 / FOLDS))
    d = d.withColumn("fold", fold.cast("int"))
    train, test = d.where("fold >= 0"), d.where("fold = -1")
    fits = fits_without_each_fold(train, "re78", TERMS)
    folds = sorted(fits)
    predicted = lambda f: sum((F.lit(float(b)) * F.col(c) for b, c in zip(fits[f], TERMS)), F.lit(0.0))
    own = F.coalesce(*(F.when(F.col("fold") == f, predicted(f)) for f in folds)) if folds else F.lit(None)
    misses = train.select("fold", F.abs(F.col("re78") - own).alias("miss")).persist()
    n = misses.count()
    rank = -(-39 * (n + 1) // 40)
    result = test.select("person_id", "re78", F.array(*(predicted(f) for f in folds)).cast("array<double>").alias("fits"))
    if rank > n:
        misses.unpersist()
        ends = result.select("person_id", "re78", F.lit(-math.inf).alias("low"), F.lit(math.inf).alias("high"))
    else:
        middle = value_at_rank(misses, "miss", rank - 1)
        spread = result.agg(F.max(F.array_max("fits") - F.array_min("fits"))).first()[0] or 0.0
        spread += 1e-6 * (1 + abs(middle))
        near = misses.where(F.abs(F.col("miss") - middle) <= spread).groupBy("fold", "miss").count().collect()
        smaller = {r["fold"]: r["count"] for r in misses.where(F.col("miss") < middle - spread).groupBy("fold").count().collect()}
        misses.unpersist()
        rows = [np.array(sorted((r["miss"], r["count"]) for r in near if r["fold"] == f)).reshape(-1, 2) for f in folds]
        values, counts = [r[:, 0] for r in rows], [r[:, 1] for r in rows]
        below = np.array([smaller.get(f, 0) for f in folds])

        def intervals(frames):
            for frame in frames:
                shifts = np.array(frame["fits"].tolist(), float).reshape(len(frame), -1)
                yield pd.DataFrame({"person_id": frame["person_id"], "re78": frame["re78"],
                                    "low": -rank_among_shifted(-shifts, values, counts, below, rank),
                                    "high": rank_among_shifted(shifts, values, counts, below, rank)})
        ends = result.mapInPandas(intervals, "person_id long, re78 double, low double, high double")
    return ends.withColumn("covered", F.col("re78").between(F.col("low"), F.col("high")))


def run_earnings_cross_conformal_intervals(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Write the intervals and, beside them, their coverage and mean width."""
    earnings_cross_conformal_intervals(spark, data_dir).write.mode("overwrite").parquet(f"{out_dir}/intervals")
    coverage = interval_coverage(spark.read.parquet(f"{out_dir}/intervals"))
    coverage.write.mode("overwrite").parquet(f"{out_dir}/coverage")
    return coverage.first().asDict()
