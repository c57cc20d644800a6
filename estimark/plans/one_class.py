"""One-class boundary: a smooth region that holds nearly all accounts, and those outside it.

A Gaussian kernel between all rows would grow with their square.  Here every row is
described by its kernel with a few hundred landmark rows (the Nystroem method), so
the fit is linear and every step is one pass over all rows that sums small matrices.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estimark.operators.linear import batch_sum
from estimark.operators.scan import value_at_rank
from estimark.plans.clusters import ZCOLS, account_features


def kernel_features(landmarks: np.ndarray, gamma: float):
    """A function from points to vectors whose inner products are the kernel, exactly so for landmarks."""
    def kernel(x):
        apart = (x ** 2).sum(axis=1)[:, None] + (landmarks ** 2).sum(axis=1) - 2 * x @ landmarks.T
        return np.exp(-gamma * np.maximum(apart, 0))
    size, axes = np.linalg.eigh(kernel(landmarks))
    kept = size > 1e-9 * size[-1]
    turn = axes[:, kept] / np.sqrt(size[kept])
    return lambda x: kernel(x) @ turn


def _fit(points: DataFrame, cols: list[str], features, nu: float, n: int) -> np.ndarray:
    """Newton steps on the one-class objective, its hinge rounded off over a width that shrinks."""
    w = batch_sum(points, cols, lambda x: features(x).sum(axis=0)) / n
    size = len(w)

    def pass_at(w: np.ndarray, rho: float, width: float):
        def sums(x):
            phi = np.hstack([features(x), np.full((len(x), 1), -1.0)])
            short = -phi @ np.append(w, rho)
            slope = np.clip((short + width) / (2 * width), 0, 1)
            loss = np.where(short >= width, short, slope ** 2 * width)
            bent = phi[np.abs(short) < width]
            return np.concatenate([[loss.sum()], -slope @ phi, (bent.T @ bent / (2 * width)).ravel()])
        total = batch_sum(points, cols, sums) / (nu * n)
        value = w @ w / 2 - rho + total[0]
        slope = total[1:size + 2] + np.append(w, -1.0)
        bend = total[size + 2:].reshape(size + 1, -1) + np.diag(np.append(np.ones(size), 1e-9))
        return value, slope, bend

    at = np.append(w, w @ w)
    for width in (0.1, 0.02, 0.004, 0.001):
        value, slope, bend = pass_at(at[:-1], at[-1], width)
        while True:
            step = np.linalg.solve(bend, slope)
            gain = slope @ step
            if gain < 1e-8:
                break
            share = 1.0
            while share > 1e-6:
                trial = at - share * step
                new = pass_at(trial[:-1], trial[-1], width)
                if new[0] <= value - 1e-4 * share * gain:
                    break
                share /= 4
            else:
                raise RuntimeError("the one-class boundary did not settle")
            at, (value, slope, bend) = trial, new
    return at[:-1]


def one_class_scores(points: DataFrame, id_col: str, cols: list[str], nu: float = 0.05, gamma: float | None = None,
                     landmarks: int = 150) -> DataFrame:
    """Per row: its id, ``score`` (below 0 outside the boundary) and ``flag``.

    A share of at most ``nu`` of the rows lies outside; those far from every landmark lie furthest out.  ``gamma`` is the kernel's, 1 / number of columns if not given, as
    suits standardised columns.  ``landmarks`` rows are chosen by a hash of the id.  Rows with a null or NaN are left out.
    """
    points = points.select(id_col, *[F.col(c).cast("double").alias(c) for c in cols]).dropna().cache()
    schema = f"{id_col} {dict(points.dtypes)[id_col]}, score double"
    n = points.count()
    if not n:
        return points.sparkSession.createDataFrame([], schema + ", flag boolean")
    gamma = gamma or 1 / len(cols)
    chosen = points.orderBy(F.xxhash64(id_col), id_col).limit(landmarks).select(*cols).collect()
    features = kernel_features(np.array(chosen, "float64"), gamma)
    w = _fit(points, cols, features, nu, n)

    def scored(batches):
        for pdf in batches:
            x = pdf[cols].to_numpy("float64")
            yield pd.DataFrame({id_col: pdf[id_col], "score": features(x) @ w})
    scores = points.mapInPandas(scored, schema).cache()
    edge = value_at_rank(scores, "score", math.floor(nu * n))  # for given weights this offset is the best one
    return scores.select(id_col, (F.col("score") - edge).alias("score"), (F.col("score") < edge).alias("flag"))


def one_class_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts outside the region of age, engagement and tenure that holds 95% of them."""
    return one_class_scores(account_features(spark, data_dir), "account_id", ZCOLS)
