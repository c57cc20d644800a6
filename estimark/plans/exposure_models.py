"""Regression models on the exposure log: clustered errors, instruments, factorial designs.

Row-level work is always a grouped aggregation of cross-products (the Gram
matrix) per experiment, or of per-cluster score sums for sandwich errors.
The driver solves k x k systems only, k being the number of model terms.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estimark.functions import dist
from estimark.operators import linear as L
from estimark.plans.units import UNITS_SQL, clean_exposures, units_only
from estimark.sources.tables import read_table

TEXT_COLUMNS = ("experiment", "variant", "segment", "page_layout", "price_display")


def exposure_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts, distinct counts and the most frequent text value of every column.

    All columns are unpivoted to (column, value-as-text) and counted in one
    grouped aggregation; per-column summaries then come from that (column,
    distinct value) table.
    """
    raw = read_table(spark, data_dir, "ab_exposures")
    cols = raw.columns
    long = raw.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v")) for c in cols
    ])).alias("__p")).select("__p.column_name", "__p.v")
    counts = long.groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("cnt"))
    text = F.col("column_name").isin(*TEXT_COLUMNS)
    summary = counts.groupBy("column_name").agg(
        F.sum("cnt").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("cnt"))), F.lit(0)).alias("n_null"),
        F.count("v").alias("n_distinct"))
    ranked = counts.where(F.col("v").isNotNull() & text).withColumn(
        "__r", F.row_number().over(Window.partitionBy("column_name").orderBy(F.col("cnt").desc(), F.col("v"))))
    top = ranked.where("__r = 1").select("column_name", F.col("v").alias("top_value"),
                                          F.col("cnt").alias("top_count"))
    return summary.join(top, "column_name", "left").select(
        "column_name", F.col("n_rows").cast("long").alias("n_rows"), F.col("n_null").cast("long").alias("n_null"),
        F.col("n_distinct").cast("long").alias("n_distinct"), "top_value",
        F.col("top_count").cast("long").alias("top_count"))


def _exposure_design(spark: SparkSession, data_dir: str) -> DataFrame:
    ex = clean_exposures(read_table(spark, data_dir, "ab_exposures")).where(F.col("value").isNotNull())
    return ex.select("experiment", "user_id", "value", "pre_value", "assigned_at",
                     F.lit(1.0).alias("intercept"),
                     F.when(F.col("variant") != "control", 1.0).otherwise(0.0).alias("t"))


TERMS = ["intercept", "t", "pre_value"]


def exposure_ols_cluster_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exposure-level OLS of spend on assignment and pre-spend, CR1 errors clustered by user."""
    d = _exposure_design(spark, data_dir).where(F.col("pre_value").isNotNull())
    by = ["experiment"]
    models = L.fit_linear(d, "value", TERMS, by)
    meat = L.meat_by_cluster(d, models, TERMS, "value", by, ["user_id"])
    out = []
    for key, m in models.items():
        s, g = meat[key]
        n, k = m.n, m.k
        factor = g / (g - 1) * (n - 1) / (n - k) if g > 1 and n > k else math.nan
        v = L.sandwich(m.xtx_inv, s) * factor
        for i, term in enumerate(TERMS):
            out.append((key[0], term, float(m.beta[i]), _sqrt(v[i, i]), int(n), int(g)))
    return spark.createDataFrame(out, "experiment string, term string, estimate double, std_error double, "
                                      "n_rows bigint, n_clusters bigint")


def _sqrt(v: float):
    return math.sqrt(v) if v is not None and v >= 0 and not math.isnan(v) else None


def utc_day(c: str):
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(c)) / 86400).cast("int"))


def exposure_ols_two_way_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exposure OLS with errors clustered by user and by assignment day (CR0, inclusion-exclusion)."""
    d = _exposure_design(spark, data_dir).where(F.col("pre_value").isNotNull()) \
        .withColumn("day", utc_day("assigned_at"))
    by = ["experiment"]
    models = L.fit_linear(d, "value", TERMS, by)
    mu = L.meat_by_cluster(d, models, TERMS, "value", by, ["user_id"])
    md = L.meat_by_cluster(d, models, TERMS, "value", by, ["day"])
    mb = L.meat_by_cluster(d, models, TERMS, "value", by, ["user_id", "day"])
    out = []
    for key, m in models.items():
        v = (L.sandwich(m.xtx_inv, mu[key][0]) + L.sandwich(m.xtx_inv, md[key][0])
             - L.sandwich(m.xtx_inv, mb[key][0]))
        for i, term in enumerate(TERMS):
            out.append((key[0], term, float(m.beta[i]), _sqrt(v[i, i]), int(mu[key][1]), int(md[key][1])))
    return spark.createDataFrame(out, "experiment string, term string, estimate double, std_error double, "
                                      "n_users bigint, n_days bigint")


def encouragement_iv_wald(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wald (ratio of covariances) estimate of engagement's effect on spend, assignment as instrument."""
    u = units_only(spark, data_dir).where(F.col("value").isNotNull()).select(
        "experiment", F.when(F.col("variant") != "control", 1.0).otherwise(0.0).alias("z"),
        F.col("engaged").cast("double").alias("d"), F.col("value").alias("y"))
    s = u.groupBy("experiment").agg(
        F.count(F.lit(1)).alias("n"), F.covar_samp("z", "y").alias("czy"), F.covar_samp("z", "d").alias("czd"),
        F.covar_samp("d", "y").alias("cdy"), F.var_samp("d").alias("vd"), F.var_samp("y").alias("vy"),
        F.corr("z", "d").alias("rho"),
        F.avg(F.when(F.col("z") == 1, F.col("d"))).alias("d1"), F.avg(F.when(F.col("z") == 0, F.col("d"))).alias("d0"))
    b = F.try_divide(F.col("czy"), F.col("czd"))
    n = F.col("n")
    # residual sum of squares of y - a - b d with a making the mean residual zero
    sse = (n - 1) * (F.col("vy") - 2 * b * F.col("cdy") + b * b * F.col("vd"))
    sigma2 = sse / (n - 2)
    sst_d = (n - 1) * F.col("vd")
    se = F.sqrt(F.try_divide(sigma2, sst_d * F.col("rho") * F.col("rho")))
    return s.select("experiment", b.alias("estimate"), se.alias("std_error"),
                    (F.col("d1") - F.col("d0")).alias("first_stage"), n.cast("long").alias("n_users"))


IV_TERMS = ["engaged", "pre_value", "intercept", "segment_ios", "segment_web"]


def two_stage_least_squares(m: np.ndarray, names: list[str], y: str, endog: list[str], exog: list[str],
                            instruments: list[str]):
    """2SLS from a cross-product matrix over ``names``: coefficients, classical vcov, sse."""
    idx = {c: i for i, c in enumerate(names)}
    X = endog + exog
    Z = instruments + exog
    ix, iz, iy = [idx[c] for c in X], [idx[c] for c in Z], idx[y]
    zz = m[np.ix_(iz, iz)]
    xz = m[np.ix_(ix, iz)]
    zy = m[iz, iy]
    zz_inv = np.linalg.pinv(zz)
    a = xz @ zz_inv @ xz.T
    a_inv = np.linalg.pinv(a)
    beta = a_inv @ (xz @ zz_inv @ zy)
    xx = m[np.ix_(ix, ix)]
    xy = m[ix, iy]
    sse = float(m[iy, iy] - 2 * beta @ xy + beta @ xx @ beta)
    return X, beta, a_inv, sse


def encouragement_iv_2sls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-stage least squares of spend on engagement, assignment as instrument, with controls."""
    u = units_only(spark, data_dir).where(F.col("value").isNotNull() & F.col("pre_value").isNotNull())
    d = u.select("experiment", F.col("value"), F.col("engaged").cast("double").alias("engaged"),
                 F.col("pre_value"), F.lit(1.0).alias("intercept"),
                 F.when(F.col("segment") == "ios", 1.0).otherwise(0.0).alias("segment_ios"),
                 F.when(F.col("segment") == "web", 1.0).otherwise(0.0).alias("segment_web"),
                 F.when(F.col("variant") != "control", 1.0).otherwise(0.0).alias("z"))
    names = ["z", "engaged", "pre_value", "intercept", "segment_ios", "segment_web", "value"]
    grams = L.collect_cross_products(d, names, ["experiment"])
    out = []
    for key, (n, _, m) in grams.items():
        terms, beta, a_inv, sse = two_stage_least_squares(
            m, names, "value", ["engaged"], ["pre_value", "intercept", "segment_ios", "segment_web"], ["z"])
        k = len(terms)
        s2 = sse / (n - k) if n > k else math.nan
        for i, t in enumerate(terms):
            out.append((key[0], t, float(beta[i]), _sqrt(s2 * a_inv[i, i]), int(n)))
    return spark.createDataFrame(out, "experiment string, term string, estimate double, std_error double, "
                                      "n_users bigint")


def _rss_rank(m: np.ndarray, cols: list[int], iy: int) -> tuple[float, int]:
    xx = m[np.ix_(cols, cols)]
    xy = m[cols, iy]
    d = np.sqrt(np.clip(np.diag(xx), 1e-300, None))
    scaled = xx / np.outer(d, d)
    ev = np.linalg.eigvalsh(scaled)
    rank = int((ev > max(ev.max(), 1e-300) * 1e-10).sum())
    beta = np.linalg.pinv(scaled, rcond=1e-10) @ (xy / d)
    rss = float(m[iy, iy] - beta @ (xy / d))
    return max(rss, 0.0), rank


def factorial_two_way_anova(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type II two-way ANOVA of exposure spend on page layout and price display with interaction."""
    ex = clean_exposures(read_table(spark, data_dir, "ab_exposures")).where(F.col("value").isNotNull())
    levels = ex.select("page_layout", "price_display").distinct().collect()
    la = sorted({r["page_layout"] for r in levels if r["page_layout"] is not None})
    lb = sorted({r["price_display"] for r in levels if r["price_display"] is not None})
    ex = ex.where(F.col("page_layout").isNotNull() & F.col("price_display").isNotNull())
    a_cols = [f"a{i}" for i in range(1, len(la))]
    b_cols = [f"b{j}" for j in range(1, len(lb))]
    ab_cols = [f"a{i}b{j}" for i in range(1, len(la)) for j in range(1, len(lb))]
    sel = [F.col("experiment"), F.lit(1.0).alias("one")]
    sel += [F.when(F.col("page_layout") == la[i], 1.0).otherwise(0.0).alias(f"a{i}") for i in range(1, len(la))]
    sel += [F.when(F.col("price_display") == lb[j], 1.0).otherwise(0.0).alias(f"b{j}") for j in range(1, len(lb))]
    sel += [F.col("value")]
    d = ex.select(*sel)
    for i in range(1, len(la)):
        for j in range(1, len(lb)):
            d = d.withColumn(f"a{i}b{j}", F.col(f"a{i}") * F.col(f"b{j}"))
    names = ["one"] + a_cols + b_cols + ab_cols + ["value"]
    grams = L.collect_cross_products(d, names, ["experiment"])
    idx = {c: i for i, c in enumerate(names)}
    iy = idx["value"]
    one = [idx["one"]]
    A = [idx[c] for c in a_cols]
    B = [idx[c] for c in b_cols]
    AB = [idx[c] for c in ab_cols]
    out = []
    for key, (n, _, m) in grams.items():
        rss_a, r_a = _rss_rank(m, one + A, iy)
        rss_b, r_b = _rss_rank(m, one + B, iy)
        rss_ab, r_ab = _rss_rank(m, one + A + B, iy)
        rss_f, r_f = _rss_rank(m, one + A + B + AB, iy)
        df_res = n - r_f
        ms_res = rss_f / df_res if df_res > 0 else math.nan
        rows = [("page_layout", rss_b - rss_ab, r_ab - r_b), ("price_display", rss_a - rss_ab, r_ab - r_a),
                ("page_layout:price_display", rss_ab - rss_f, r_f - r_ab)]
        for src, ss, df_ in rows:
            ss = max(ss, 0.0)
            f = (ss / df_) / ms_res if df_ > 0 and ms_res > 0 else None
            p = dist.f_sf(f, df_, df_res) if f is not None else None
            out.append((key[0], src, ss, int(df_), f, p))
        out.append((key[0], "residual", rss_f, int(df_res), None, None))
    return spark.createDataFrame(out, "experiment string, source string, ss double, df bigint, "
                                      "f_stat double, p_value double")


def layout_badge_conjoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell means of spend per layout and price display, the best cell, and a main-effects fit."""
    ex = clean_exposures(read_table(spark, data_dir, "ab_exposures")).where(F.col("value").isNotNull())
    d = ex.select("page_layout", "price_display", "value", F.lit(1.0).alias("intercept"),
                  F.when(F.col("page_layout") == "grid", 1.0).otherwise(0.0).alias("grid"),
                  F.when(F.col("page_layout") == "list", 1.0).otherwise(0.0).alias("list"),
                  F.when(F.col("price_display") == "badge", 1.0).otherwise(0.0).alias("badge"))
    x = ["intercept", "grid", "list", "badge"]
    model = L.fit_linear(d, "value", x)[()]
    b = [float(v) for v in model.beta]
    cells = d.groupBy("page_layout", "price_display").agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("cell_mean"))
    fitted = (F.lit(b[0]) + F.lit(b[1]) * (F.col("page_layout") == "grid").cast("double")
              + F.lit(b[2]) * (F.col("page_layout") == "list").cast("double")
              + F.lit(b[3]) * (F.col("price_display") == "badge").cast("double"))
    w = Window.orderBy(F.col("cell_mean").desc(), F.col("page_layout"), F.col("price_display"))
    return cells.select("page_layout", "price_display", F.col("n").cast("long").alias("n"), "cell_mean",
                        fitted.alias("fitted"), (F.row_number().over(w) == 1).alias("best"))


# Reference SQL (DuckDB dialect) for jobs above whose result SQL can state.

IV_WALD_SQL = UNITS_SQL + """,
u AS (
  SELECT experiment, CASE WHEN variant <> 'control' THEN 1.0 ELSE 0.0 END AS z,
         CAST(engaged AS DOUBLE) AS d, value AS y
  FROM units WHERE value IS NOT NULL),
s AS (
  SELECT experiment, count(*) AS n, covar_samp(z, y) / covar_samp(z, d) AS b,
         covar_samp(d, y) AS cdy, var_samp(d) AS vd, var_samp(y) AS vy, corr(z, d) AS rho,
         avg(d) FILTER (WHERE z = 1) - avg(d) FILTER (WHERE z = 0) AS first_stage
  FROM u GROUP BY experiment)
SELECT experiment, b AS estimate,
       sqrt(((n - 1) * (vy - 2 * b * cdy + b * b * vd) / (n - 2)) / ((n - 1) * vd * rho * rho)) AS std_error,
       first_stage, n AS n_users
FROM s
"""

COLUMN_PROFILE_SQL = """
WITH long AS (
  SELECT 'user_id' AS column_name, CAST(user_id AS VARCHAR) AS v FROM ab_exposures
  UNION ALL SELECT 'experiment' AS column_name, CAST(experiment AS VARCHAR) AS v FROM ab_exposures
  UNION ALL SELECT 'variant' AS column_name, CAST(variant AS VARCHAR) AS v FROM ab_exposures
  UNION ALL SELECT 'segment' AS column_name, CAST(segment AS VARCHAR) AS v FROM ab_exposures
  UNION ALL SELECT 'page_layout' AS column_name, CAST(page_layout AS VARCHAR) AS v FROM ab_exposures
  UNION ALL SELECT 'price_display' AS column_name, CAST(price_display AS VARCHAR) AS v FROM ab_exposures
  UNION ALL SELECT 'engaged' AS column_name, CAST(engaged AS VARCHAR) AS v FROM ab_exposures
  UNION ALL SELECT 'pre_value' AS column_name, CAST(pre_value AS VARCHAR) AS v FROM ab_exposures
  UNION ALL SELECT 'value' AS column_name, CAST(value AS VARCHAR) AS v FROM ab_exposures
  UNION ALL SELECT 'converted' AS column_name, CAST(converted AS VARCHAR) AS v FROM ab_exposures
  UNION ALL SELECT 'assigned_at' AS column_name, CAST(assigned_at AS VARCHAR) AS v FROM ab_exposures
  UNION ALL SELECT 'logged_at' AS column_name, CAST(logged_at AS VARCHAR) AS v FROM ab_exposures),
cnt AS (SELECT column_name, v, count(*) AS c FROM long GROUP BY ALL),
top AS (
  SELECT column_name, v AS top_value, c AS top_count FROM (
    SELECT column_name, v, c, row_number() OVER (PARTITION BY column_name ORDER BY c DESC, v) AS r
    FROM cnt WHERE v IS NOT NULL) WHERE r = 1)
SELECT c.column_name, sum(c.c) AS n_rows, coalesce(sum(c.c) FILTER (WHERE c.v IS NULL), 0) AS n_null,
       count(c.v) AS n_distinct,
       CASE WHEN c.column_name IN ('experiment', 'variant', 'segment', 'page_layout', 'price_display')
            THEN any_value(t.top_value) END AS top_value,
       CASE WHEN c.column_name IN ('experiment', 'variant', 'segment', 'page_layout', 'price_display')
            THEN any_value(t.top_count) END AS top_count
FROM cnt c LEFT JOIN top t USING (column_name) GROUP BY c.column_name
"""


DML_X = ["intercept", "pre_value", "segment_ios", "segment_web"]


def encouragement_iv_double_ml(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Cross-fitted IV effect of engagement on spend with least-squares nuisance learners.

    Per experiment, one grouped pass collects cross-products by fold; each
    fold's out-of-fold coefficients are the totals minus that fold, so the
    learners for every fold come from one aggregation.  Residualised y, d and z
    then give the ratio estimate and its influence-function error.
    """
    u = units_only(spark, data_dir).where(F.col("value").isNotNull() & F.col("pre_value").isNotNull())
    d = u.select("experiment", (F.col("user_id") % folds).cast("int").alias("fold"), F.lit(1.0).alias("intercept"),
                 "pre_value", F.when(F.col("segment") == "ios", 1.0).otherwise(0.0).alias("segment_ios"),
                 F.when(F.col("segment") == "web", 1.0).otherwise(0.0).alias("segment_web"),
                 F.col("value").alias("y"), F.col("engaged").cast("double").alias("d"),
                 F.when(F.col("variant") != "control", 1.0).otherwise(0.0).alias("z"))
    names = DML_X + ["y", "d", "z"]
    grams = L.collect_cross_products(d, names, ["experiment", "fold"])
    k = len(DML_X)
    totals: dict = {}
    for (e, f), (_, _, g) in grams.items():
        totals[e] = totals.get(e, 0) + g
    rows = []
    for (e, f), (_, _, g) in grams.items():
        rest = totals[e] - g
        inv, _ = L.safe_inverse(rest[:k, :k])
        coefs = [inv @ rest[:k, k + j] for j in range(3)]
        rows.append((e, int(f), *[float(v) for c in coefs for v in c]))
    cols = [f"{t}_{i}" for t in ("by", "bd", "bz") for i in range(k)]
    tab = spark.createDataFrame(rows, "experiment string, fold int, " + ", ".join(f"{c} double" for c in cols))
    j = d.join(F.broadcast(tab), ["experiment", "fold"])

    def res(var, pre):
        return F.col(var) - sum((F.col(f"{pre}_{i}") * F.col(x) for i, x in enumerate(DML_X)), F.lit(0.0))
    r = j.select("experiment", res("y", "by").alias("ry"), res("d", "bd").alias("rd"), res("z", "bz").alias("rz"))
    s = r.groupBy("experiment").agg(F.sum(F.col("rz") * F.col("ry")).alias("zy"),
                                    F.sum(F.col("rz") * F.col("rd")).alias("zd"), F.count(F.lit(1)).alias("n"))
    theta = F.col("zy") / F.col("zd")
    psi = r.join(s, "experiment").select("experiment", (F.col("rz") * (F.col("ry") - theta * F.col("rd"))).alias("psi"))
    v = psi.groupBy("experiment").agg(F.sum(F.col("psi") * F.col("psi")).alias("pp"))
    return s.join(v, "experiment").select("experiment", theta.alias("estimate"),
                                          (F.sqrt("pp") / F.abs(F.col("zd"))).alias("std_error"),
                                          F.col("n").cast("long").alias("n_users"))
