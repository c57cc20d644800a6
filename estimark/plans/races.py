"""Close elections: sharp regression discontinuity at a zero winning margin.

Each side's local polynomial is a weighted least-squares fit whose
cross-products are aggregated per side (and per outcome, for the placebo
covariates) in a single grouped pass over the rows inside the band.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estimark.operators import linear as L
from estimark.operators.neighbors import knn_exact
from estimark.sources.tables import read_table


def races(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "races")


def local_polynomial_jump(df: DataFrame, y: str, running: str, h: float, p: int, by: list[str] | None = None):
    """Right-minus-left intercepts of triangular-kernel local polynomials of degree ``p``.

    Returns ``{key: (estimate, n_left, n_right, std_error)}``; the error is a
    heteroskedasticity-robust (HC0) sandwich of each side's intercept, added
    over the two sides.
    """
    by = by or []
    x = F.col(running).cast("double")
    d = df.where(F.col(y).isNotNull() & (F.abs(x) < h)).select(
        *by, F.col(y).cast("double").alias("__y"), F.when(x >= 0, "right").otherwise("left").alias("__side"),
        (1 - F.abs(x) / h).alias("__w"), *[F.pow(x, j).alias(f"__x{j}") for j in range(p + 1)])
    d = d.where(F.col("__w") > 0)
    terms = [f"__x{j}" for j in range(p + 1)]
    keys = by + ["__side"]
    models = L.fit_linear(d, "__y", terms, keys, weight="__w")
    # HC0 meat with weights: sum (w e)^2 x x'
    meat = L.meat_by_rows(d, models, terms, "__y", keys, obs_weight="__w")
    out = {}
    groups = {k[:-1] for k in models}
    for g in groups:
        r = models.get(g + ("right",))
        lft = models.get(g + ("left",))
        if r is None or lft is None:
            continue
        vr = L.sandwich(r.xtx_inv, meat[g + ("right",)])[0, 0]
        vl = L.sandwich(lft.xtx_inv, meat[g + ("left",)])[0, 0]
        se = math.sqrt(vr + vl) if vr + vl >= 0 else None
        out[g] = (float(r.beta[0] - lft.beta[0]), int(lft.n), int(r.n), se)
    return out


def neighbour_variances(df: DataFrame, id_col: str, y: str, running: str, h: float, neighbours: int = 3) -> DataFrame:
    """Rows within ``h`` of zero as side, x, weight, and the outcome's ``variance`` among nearest rows of the same side.

    A row's outcome is compared with the mean of its ``neighbours`` nearest rows, which unlike the residuals of a fit
    doesn't depend on the fit's shape.
    """
    x = F.col(running).cast("double")
    band = df.where(F.col(y).isNotNull() & (F.abs(x) < h)).select(
        F.col(id_col).alias("id"), F.col(y).cast("double").alias("y"), x.alias("x"), (1 - F.abs(x) / h).alias("weight"),
        F.when(x >= 0, "right").otherwise("left").alias("side"))
    near = [knn_exact(band.where(F.col("side") == side), "id", ["x"], neighbours) for side in ("left", "right")]
    means = near[0].union(near[1]).join(band.select(F.col("id").alias("neighbour_id"), F.col("y").alias("other")), "neighbour_id") \
        .groupBy("id").agg(F.avg("other").alias("mean"), F.count("*").alias("k"))
    return band.join(means, "id").select(
        "side", "x", "weight", (F.col("k") / (F.col("k") + 1) * (F.col("y") - F.col("mean")) ** 2).alias("variance"))


def jump_errors(variances: DataFrame, degrees) -> dict[int, float | None]:
    """Standard error of the difference between both sides' intercepts, by degree of the polynomial."""
    terms = [f"x{j}" for j in range(max(degrees) + 1)]
    rows = variances.select("side", "weight", (F.col("weight") ** 2 * F.col("variance")).alias("spread"),
                            *(F.pow("x", F.lit(j)).alias(t) for j, t in enumerate(terms)))
    bread, meat = (L.collect_cross_products(rows, terms, ["side"], w) for w in ("weight", "spread"))
    out = {}
    for p in degrees:
        own = slice(p + 1)
        parts = [L.sandwich(L.safe_inverse(bread[side][2][own, own])[0], meat[side][2][own, own])[0, 0] for side in bread]
        out[p] = math.sqrt(sum(parts)) if len(parts) == 2 and sum(parts) >= 0 else None
    return out


def close_race_rdd(spark: SparkSession, data_dir: str, h: float = 10.0, degrees=(1,)) -> DataFrame:
    """Sharp discontinuity in next-election vote share at a zero margin (triangular kernel, nearest-neighbour errors)."""
    r = races(spark, data_dir)
    errors = jump_errors(neighbour_variances(r, "race_id", "vote_next", "margin", h), degrees)
    rows = []
    for p in degrees:
        est, nl, nr, _ = local_polynomial_jump(r, "vote_next", "margin", h, p)[()]
        rows.append((int(p), float(h), est, nl, nr, errors[p]))
    return spark.createDataFrame(rows, "p int, h double, estimate double, n_left bigint, n_right bigint, "
                                       "std_error double")


COVARIATES = ("terms_house", "terms_senate", "population")


def close_race_covariate_balance(spark: SparkSession, data_dir: str, h: float = 10.0) -> DataFrame:
    """Placebo jumps at a zero margin in pre-determined race covariates, all in one pass."""
    r = races(spark, data_dir)
    long = r.select("margin", F.explode(F.array(*[
        F.struct(F.lit(c).alias("covariate"), F.col(c).cast("double").alias("v")) for c in COVARIATES
    ])).alias("__c")).select("margin", "__c.covariate", "__c.v")
    res = local_polynomial_jump(long, "v", "margin", h, 1, ["covariate"])
    rows = [(k[0], v[0], v[1], v[2]) for k, v in sorted(res.items())]
    return spark.createDataFrame(rows, "covariate string, estimate double, n_left bigint, n_right bigint")


def close_race_binned_means(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Equal-width bin means of margin and next vote share on each side of zero."""
    r = races(spark, data_dir).where(F.col("vote_next").isNotNull() & F.col("margin").between(-100, 100))
    w = 100.0 / bins
    m = F.col("margin")
    side = F.when(m >= 0, "right").otherwise("left")
    b = F.when(m >= 0, F.least(F.floor(m / w) + 1, F.lit(bins))).otherwise(F.floor((m + 100) / w) + 1)
    g = r.groupBy(side.alias("side"), b.cast("int").alias("bin")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("margin").alias("mean_margin"), F.avg("vote_next").alias("mean_vote"))
    lower = F.when(F.col("side") == "right", (F.col("bin") - 1) * w).otherwise(-100 + (F.col("bin") - 1) * w)
    return g.select("side", "bin", lower.alias("lower"), (lower + w).alias("upper"),
                    F.col("n").cast("long").alias("n"), "mean_margin", "mean_vote")


def close_race_bandwidth(spark: SparkSession, data_dir: str, pilot: float = 20.0) -> DataFrame:
    """Plug-in bandwidths for the local-linear jump (Imbens-Kalyanaraman style).

    Pilot quantities come from grouped passes: the density of the margin at
    zero, the residual variance on each side inside a pilot band, and the
    curvature from a global quadratic per side.  'mse' uses the MSE-optimal
    rate n^(-1/5); 'coverage' shrinks it to the coverage-error rate n^(-1/4).
    """
    r = races(spark, data_dir).where(F.col("vote_next").isNotNull())
    n = r.count()
    sd = r.agg(F.stddev_samp("margin")).first()[0]
    h1 = 1.84 * sd * n ** (-0.2)
    dens = r.where(F.abs(F.col("margin")) <= h1).count() / (2 * h1 * n)
    side = F.when(F.col("margin") >= 0, "right").otherwise("left")
    d = r.select(side.alias("side"), F.col("margin").cast("double").alias("x1"), F.col("vote_next").alias("y"),
                 F.lit(1.0).alias("x0"), F.pow(F.col("margin"), 2).alias("x2"))
    quad = L.fit_linear(d, "y", ["x0", "x1", "x2"], ["side"])
    band = d.where(F.abs(F.col("x1")) < pilot)
    lin = L.fit_linear(band, "y", ["x0", "x1"], ["side"])
    ck = 3.4375
    rows = []
    curv = {s: 2 * float(quad[(s,)].beta[2]) for s in ("left", "right")}
    var = {s: lin[(s,)].sigma2 for s in ("left", "right")}
    bias2 = (curv["right"] - curv["left"]) ** 2
    reg = 3 * (var["left"] / max(lin[("left",)].n, 1) + var["right"] / max(lin[("right",)].n, 1)) / pilot ** 4
    h_mse = ck * ((var["left"] + var["right"]) / (dens * (bias2 + reg))) ** 0.2 * n ** (-0.2)
    rows.append(("mse", "common", float(h_mse)))
    rows.append(("coverage", "common", float(h_mse * n ** (-0.05))))
    for s in ("left", "right"):
        hs = ck * (2 * var[s] / (dens * (curv[s] ** 2 + reg))) ** 0.2 * n ** (-0.2)
        rows.append(("mse", s, float(hs)))
        rows.append(("coverage", s, float(hs * n ** (-0.05))))
    return spark.createDataFrame(rows, "rule string, side string, h double")


# Reference SQL (DuckDB dialect) for the binned means.
BINNED_MEANS_SQL = """
WITH r AS (SELECT margin, vote_next FROM races WHERE vote_next IS NOT NULL AND margin BETWEEN -100 AND 100),
b AS (SELECT CASE WHEN margin >= 0 THEN 'right' ELSE 'left' END AS side,
             CAST(CASE WHEN margin >= 0 THEN least(floor(margin / 5.0) + 1, 20)
                       ELSE floor((margin + 100) / 5.0) + 1 END AS INTEGER) AS bin, margin, vote_next FROM r)
SELECT side, bin, CASE WHEN side = 'right' THEN (bin - 1) * 5.0 ELSE -100 + (bin - 1) * 5.0 END AS lower,
       CASE WHEN side = 'right' THEN (bin - 1) * 5.0 ELSE -100 + (bin - 1) * 5.0 END + 5.0 AS upper,
       count(*) AS n, avg(margin) AS mean_margin, avg(vote_next) AS mean_vote
FROM b GROUP BY side, bin
"""
