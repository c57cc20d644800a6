"""Experiment read-outs on the exposure log: tests, effect sizes, intervals and sizing.

Each job takes the table folder and returns a small result DataFrame.  The
row-scale work is the unit preparation (two grouped aggregations) and one
grouped pass per statistic; the arm-versus-control layout from
:func:`versus_control` lets every comparison share a single aggregation.
"""

from __future__ import annotations

import math

import numpy as np

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estimark.functions import dist, tails
from estimark.functions import tails
from estimark.operators import hypothesis as H
from estimark.operators.scan import exact_quantiles
from estimark.plans.units import UNITS_SQL, load_units, units_only

GROUP = ["experiment", "variant"]
METRICS = ("value", "converted")


def _metric_long(units: DataFrame, keep: list[str]) -> DataFrame:
    """Units stacked per metric: columns ``keep`` + metric + y."""
    return units.select(*keep, F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("y")) for m in METRICS
    ])).alias("__m")).select(*keep, "__m.metric", "__m.y")


def _vs_control(units: DataFrame) -> DataFrame:
    return H.versus_control(units, ["experiment"], "variant", "control")


def experiment_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Welch comparison of each variant with control for spend and conversion."""
    units, excluded = load_units(spark, data_dir)
    pairs = _vs_control(units)
    long = _metric_long(pairs, ["experiment", "variant", "t"])
    res = H.welch_test(long, ["experiment", "variant", "metric"], "y")
    res = res.join(excluded, "experiment", "left")
    return res.select(
        "experiment", "variant", "metric",
        F.col("n_control").cast("long").alias("n_control"),
        F.col("n_variant").cast("long").alias("n_variant"),
        "mean_control", "mean_variant", "diff", "t_stat", "df", "p_value", "ci_low", "ci_high",
        F.coalesce(F.col("n_excluded"), F.lit(0)).cast("long").alias("n_excluded"))


def excluded_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report of users left out of an experiment for being in two variants."""
    from estimark.plans.units import clean_exposures
    from estimark.sources.tables import read_table
    ex = clean_exposures(read_table(spark, data_dir, "ab_exposures"))
    return ex.groupBy("experiment", "user_id").agg(
        F.sort_array(F.collect_set("variant")).alias("variants")).where(F.size("variants") > 1)


def experiment_conversion_posterior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Beta(1, 1) prior updated with converted units per experiment and variant."""
    units = units_only(spark, data_dir)
    return H.beta_posterior(units, GROUP, "converted")


def experiment_jackknife_se(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leave-one-out jackknife of the mean and variance of unit spend."""
    units = units_only(spark, data_dir)
    return H.jackknife_mean_variance(units, GROUP, "value").select(
        "experiment", "variant", "statistic", "n", "theta", "se", "pseudo_mean")


def effect_size_cohen_d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohen's d of each variant against control, for spend and conversion."""
    units = units_only(spark, data_dir)
    long = _metric_long(_vs_control(units), ["experiment", "variant", "t"])
    return H.cohen_d(long, ["experiment", "variant", "metric"], "y")


def metric_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moments and quartiles of unit spend per experiment and variant."""
    units = units_only(spark, data_dir)
    d = H.describe(units, GROUP, "value")
    # skewness/kurtosis in Spark use population moments: m3/m2^1.5 and m4/m2^2 - 3
    return d.select("experiment", "variant", F.col("n").cast("long").alias("n"), "mean", "sd", "min",
                    "q1", "median", "q3", "max", "sem", "skew", "kurtosis")


def variant_anova(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-way ANOVA of unit spend across the variants of each experiment."""
    units = units_only(spark, data_dir)
    a = H.anova_one_way(units, ["experiment"], "variant", "value")
    return a.select("experiment", F.col("k").cast("int").alias("k"), F.col("n").cast("long").alias("n"),
                    "ss_between", "ss_within", F.col("df_between").cast("int").alias("df_between"),
                    F.col("df_within").cast("long").alias("df_within"), "f_stat", "p_value", "eta_sq")


def variant_tukey_hsd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tukey-Kramer comparisons of every pair of variants."""
    units = units_only(spark, data_dir)
    return H.tukey_hsd(units, ["experiment"], "variant", "value")


def rank_sum_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mann-Whitney test of each variant against control with rank-biserial effect."""
    units = units_only(spark, data_dir)
    return H.mann_whitney(_vs_control(units), ["experiment", "variant"], "value")


def spend_change_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paired t and Wilcoxon signed-rank tests of in-test spend against pre-period spend."""
    units = units_only(spark, data_dir).where(F.col("value").isNotNull()) \
        .withColumn("d", F.col("value") - F.col("pre_value"))
    t = H.paired_t(units, GROUP, "d").withColumn("test", F.lit("paired_t"))
    w = H.signed_rank(units, GROUP, "d").withColumn("test", F.lit("signed_rank"))
    cols = ["experiment", "variant", "test", F.col("n").cast("long").alias("n"), "statistic",
            F.col("df").cast("double").alias("df"), "p_value"]
    return t.select(*cols).unionByName(w.select(*cols))


def variance_equality_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Levene (median-centred) and Bartlett tests of equal spend variance."""
    units = units_only(spark, data_dir).where(F.col("value").isNotNull())
    lev = H.levene_median(units, ["experiment"], "variant", "value")
    bar = H.bartlett(units, ["experiment"], "variant", "value")
    cols = ["experiment", "test", "statistic", F.col("df1").cast("int").alias("df1"),
            F.col("df2").cast("long").alias("df2"), "p_value"]
    return lev.select(*cols).unionByName(bar.select(*cols))


def metric_ks_normal(spark: SparkSession, data_dir: str) -> DataFrame:
    """KS distance of unit spend to a fitted normal and the Berry-Esseen bound."""
    units = units_only(spark, data_dir)
    return H.ks_normal(units, GROUP, "value").select(
        "experiment", "variant", F.col("n").cast("long").alias("n"), "mean", "sd", "ks_stat", "berry_esseen")


def experiment_bootstrap_ci(spark: SparkSession, data_dir: str, reps: int = 1000,
                            seed: int = 7) -> DataFrame:
    """Bootstrap SE and percentile interval of the variant-minus-control spend difference."""
    units = units_only(spark, data_dir).where(F.col("value").isNotNull())
    res = H.block_bootstrap_diff(_vs_control(units), ["experiment", "variant"], ["user_id"], "value",
                                 reps=reps, seed=seed)
    return res.select("experiment", "variant", "estimate", "se_boot", "ci_low", "ci_high",
                      F.col("reps").cast("int").alias("reps"))


def experiment_lognormal_ate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Difference of lognormal means among spenders, with a delta-method error."""
    units = units_only(spark, data_dir).where(F.col("value") > 0)
    pairs = _vs_control(units)
    lv = F.log(F.col("value"))
    m = pairs.groupBy("experiment", "variant", "t").agg(
        F.count(lv).alias("n"), F.avg(lv).alias("mu"), F.var_pop(lv).alias("s2"))
    m = m.withColumn("m", F.exp(F.col("mu") + F.col("s2") / 2)) \
        .withColumn("vm", F.col("m") * F.col("m") * (F.col("s2") / F.col("n")
                                                      + F.col("s2") * F.col("s2") / (2 * F.col("n"))))
    v = m.where("t = 1").select("experiment", "variant", F.col("m").alias("mean_variant"),
                                F.col("vm").alias("vm1"), F.col("n").alias("n_variant"))
    c = m.where("t = 0").select("experiment", "variant", F.col("m").alias("mean_control"),
                                F.col("vm").alias("vm0"), F.col("n").alias("n_control"))
    j = v.join(c, ["experiment", "variant"])
    return j.select("experiment", "variant", "mean_variant", "mean_control",
                    (F.col("mean_variant") - F.col("mean_control")).alias("estimate"),
                    F.sqrt(F.col("vm1") + F.col("vm0")).alias("std_error"),
                    F.col("n_variant").cast("long").alias("n_variant"),
                    F.col("n_control").cast("long").alias("n_control"))


POWER_LIFTS = (0.01, 0.02, 0.05, 0.10)


def experiment_power_plan(spark: SparkSession, data_dir: str, lifts=POWER_LIFTS,
                          alpha: float = 0.05, power: float = 0.8) -> DataFrame:
    """Units per arm needed for relative lifts, and power at the observed control size."""
    units = units_only(spark, data_dir).where(F.col("variant") == "control")
    long = _metric_long(units, ["experiment"]).where(F.col("y").isNotNull())
    m = long.groupBy("experiment", "metric").agg(
        F.avg("y").alias("m"), F.stddev_samp("y").alias("sd"), F.count("y").alias("n_obs"))
    za = dist.norm_ppf(1 - alpha / 2)
    zb = dist.norm_ppf(power)
    g = m.withColumn("lift", F.explode(F.array(*[F.lit(float(x)) for x in lifts])))
    g = g.withColumn("delta", F.col("lift") * F.col("m"))
    n_req = F.ceil(F.try_divide(2 * F.col("sd") * F.col("sd") * F.lit((za + zb) ** 2),
                                F.col("delta") * F.col("delta")))
    zarg = F.lit(za) - F.try_divide(F.col("delta"), F.col("sd") * F.sqrt(2.0 / F.col("n_obs")))
    return g.select("experiment", "metric", "lift", "delta", "sd", n_req.cast("long").alias("n_required"),
                    (1 - tails.normal_cdf(zarg)).alias("power_at_observed"))


def experiment_minimum_detectable_effect(spark: SparkSession, data_dir: str, alpha: float = 0.05,
                                         power: float = 0.8) -> DataFrame:
    """Smallest spend effect detectable at the measured size, treated share and R-squared."""
    units = units_only(spark, data_dir).where(F.col("value").isNotNull())
    s = units.groupBy("experiment").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.when(F.col("variant") != "control", 1.0).otherwise(0.0)).alias("p"),
        F.corr("value", "pre_value").alias("r"),
        F.stddev_samp("value").alias("sd"))
    mult = dist.norm_ppf(1 - alpha / 2) + dist.norm_ppf(power)
    r2 = F.coalesce(F.col("r") * F.col("r"), F.lit(0.0))
    mde_std = F.lit(mult) * F.sqrt(F.try_divide(1 - r2, F.col("p") * (1 - F.col("p")) * F.col("n")))
    return s.select("experiment", F.col("n").cast("long").alias("n"), "p", r2.alias("r2"), "sd",
                    mde_std.alias("mde_std"), (mde_std * F.col("sd")).alias("mde"))


def _noncentral_f_sample_size(eta: float | None, k: int, alpha: float, power: float):
    if eta is None or k is None or k < 2 or not eta > 0 or eta >= 1:
        return None, None
    f2 = eta / (1 - eta)

    def pw(n: int) -> float:
        d1, d2 = k - 1, k * (n - 1)
        crit = dist.f_ppf(1 - alpha, d1, d2)
        return dist.ncf_sf(crit, d1, d2, f2 * k * n)

    lo, hi = 2, 2
    if pw(2) >= power:
        return 2, pw(2)
    while pw(hi) < power:
        lo, hi = hi, hi * 2
        if hi > 1 << 40:
            return None, None
    while hi - lo > 1:
        mid = (lo + hi) // 2
        if pw(mid) >= power:
            hi = mid
        else:
            lo = mid
    return hi, pw(hi)


def anova_sample_size(spark: SparkSession, data_dir: str, alpha: float = 0.05,
                      power: float = 0.8) -> DataFrame:
    """Units per group for 80% power in a one-way ANOVA at the observed eta squared."""
    a = variant_anova(spark, data_dir).select("experiment", "eta_sq", "k")

    def solve(it):
        for pdf in it:
            res = [_noncentral_f_sample_size(e, int(kk), alpha, power)
                   for e, kk in zip(pdf["eta_sq"], pdf["k"])]
            yield pd.DataFrame({"experiment": pdf["experiment"], "eta_sq": pdf["eta_sq"],
                                "n_per_group": pd.array([r[0] for r in res], dtype="Int64"),
                                "achieved_power": [r[1] for r in res]})

    return a.mapInPandas(solve, "experiment string, eta_sq double, n_per_group bigint, achieved_power double")


def adjusted_differences(pairs: DataFrame, covariate: str) -> dict[tuple, tuple]:
    """Per (experiment, variant): adjusted and plain difference in value with HC1 errors, and the number of units.

    Value is regressed on t, the centred covariate and their product; ``pairs``
    holds each variant's units (t = 1) with those of control (t = 0).
    """
    from estimark.operators import linear as L
    by = ["experiment", "variant"]
    means = pairs.groupBy(*by).agg(F.avg(covariate).alias("__pm"))
    d = pairs.join(means, by).select(
        *by, "t", "value", F.lit(1.0).alias("intercept"), F.col("t").cast("double").alias("tt"),
        (F.col(covariate) - F.col("__pm")).alias("c"))
    d = d.withColumn("tc", F.col("tt") * F.col("c")).cache()
    x = ["intercept", "tt", "c", "tc"]
    models = L.fit_linear(d, "value", x, by)
    meat = L.meat_by_rows(d, models, x, "value", by)
    arms = {}
    for r in d.groupBy(*by, "t").agg(F.count("value").alias("n"), F.avg("value").alias("m"),
                                     F.var_pop("value").alias("v")).collect():
        arms.setdefault((r["experiment"], r["variant"]), {})[int(r["t"])] = (r["n"], r["m"], r["v"])
    d.unpersist()
    out = {}
    for key, model in models.items():
        n = model.n
        v = (L.sandwich(model.xtx_inv, meat[key]) * n / (n - model.k))[1, 1]
        plain = plain_error = None
        if set(own := arms.get(key, {})) == {0, 1}:
            (n0, m0, v0), (n1, m1, v1) = own[0], own[1]
            plain = float(m1 - m0)
            plain_error = math.sqrt((v1 / n1 + v0 / n0) * n / (n - 2)) or None
        out[key] = (float(model.beta[1]), math.sqrt(v) if v >= 0 else None, plain, plain_error, int(n))
    return out


def experiment_cuped_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regression adjustment for pre-period spend with an arm interaction (Lin), HC1 errors."""
    units = units_only(spark, data_dir).where(F.col("value").isNotNull() & F.col("pre_value").isNotNull())
    out = []
    for key, (estimate, error, plain, plain_error, n) in adjusted_differences(_vs_control(units), "pre_value").items():
        reduction = 1 - (error / plain_error) ** 2 if error is not None and plain_error else None
        out.append((*key, estimate, error, plain, reduction, n))
    schema = ("experiment string, variant string, estimate double, std_error double, "
              "unadjusted_diff double, variance_reduction double, n_units bigint")
    return spark.createDataFrame(out, schema)


def experiment_preperiod_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled t and z tests of users' spend before the test, each variant against control."""
    s = _vs_control(units_only(spark, data_dir)).where("pre_value is not null").groupBy("experiment", "variant").agg(
        *[f(F.when(F.col("t") == t, F.col("pre_value"))).alias(f"{name}{t}") for t in (0, 1)
          for name, f in (("n", F.count), ("m", F.avg), ("v", F.var_samp))])
    n0, n1 = F.col("n0").cast("double"), F.col("n1").cast("double")
    df = n0 + n1 - 2
    pooled = F.sqrt(((n1 - 1) * F.col("v1") + (n0 - 1) * F.col("v0")) / F.nullif(df, F.lit(0.0)) * (1 / n1 + 1 / n0))
    enough = (F.col("n0") > 1) & (F.col("n1") > 1)
    tests = F.array(F.struct(F.lit("pooled_t").alias("test"), F.when(enough, pooled).alias("std_error"), df.alias("df")),
                    F.struct(F.lit("z").alias("test"), F.when(enough, F.sqrt(F.col("v1") / n1 + F.col("v0") / n0))
                             .alias("std_error"), F.lit(None).cast("double").alias("df")))
    s = s.where("n0 > 0 and n1 > 0").select("experiment", "variant", F.col("n1").alias("n_variant"),
                                            F.col("n0").alias("n_control"), (F.col("m1") - F.col("m0")).alias("diff"),
                                            F.inline(tests))
    s = s.withColumn("statistic", F.col("diff") / F.nullif("std_error", F.lit(0.0)))
    is_t = F.col("test") == "pooled_t"
    width = F.when(is_t, tails.t_quantile(F.lit(0.975), "df")).otherwise(F.lit(1.959963984540054)) * F.col("std_error")
    width = F.when(F.col("statistic").isNotNull(), width)
    return s.select("experiment", "variant", "test", "n_variant", "n_control", "diff", "std_error", "df", "statistic",
                    F.when(is_t, tails.t_two_sided_p("statistic", "df")).otherwise(
                        tails.normal_two_sided_p("statistic")).alias("p_value"),
                    (F.col("diff") - width).alias("ci_low"), (F.col("diff") + width).alias("ci_high"))


# Reference SQL (DuckDB dialect) stating what some of the jobs above return.
# Each statement runs over the raw tables registered as views by their names.

COHEN_D_SQL = UNITS_SQL + """,
pairs AS (
  SELECT u.experiment, v.variant, 1 AS t, u.value, u.converted FROM units u
    JOIN (SELECT DISTINCT experiment, variant FROM units WHERE variant <> 'control') v
      ON u.experiment = v.experiment AND u.variant = v.variant
  UNION ALL
  SELECT u.experiment, v.variant, 0 AS t, u.value, u.converted FROM units u
    JOIN (SELECT DISTINCT experiment, variant FROM units WHERE variant <> 'control') v
      ON u.experiment = v.experiment AND u.variant = 'control'),
long AS (
  SELECT experiment, variant, t, 'value' AS metric, CAST(value AS DOUBLE) AS y FROM pairs
  UNION ALL
  SELECT experiment, variant, t, 'converted', CAST(converted AS DOUBLE) FROM pairs),
m AS (
  SELECT experiment, variant, metric,
         count(y) FILTER (WHERE t = 1) AS n1, avg(y) FILTER (WHERE t = 1) AS m1, var_samp(y) FILTER (WHERE t = 1) AS v1,
         count(y) FILTER (WHERE t = 0) AS n0, avg(y) FILTER (WHERE t = 0) AS m0, var_samp(y) FILTER (WHERE t = 0) AS v0
  FROM long GROUP BY ALL),
p AS (SELECT *, sqrt(((n1 - 1) * v1 + (n0 - 1) * v0) / (n1 + n0 - 2)) AS pooled_sd FROM m)
SELECT experiment, variant, metric, pooled_sd,
       CASE WHEN pooled_sd > 0 THEN (m1 - m0) / pooled_sd END AS cohen_d
FROM p
"""

LOGNORMAL_ATE_SQL = UNITS_SQL + """,
arm AS (
  SELECT experiment, variant, count(*) AS n, avg(ln(value)) AS mu, var_pop(ln(value)) AS s2
  FROM units WHERE value > 0 GROUP BY ALL),
mm AS (SELECT *, exp(mu + s2 / 2) AS m FROM arm),
vv AS (SELECT *, m * m * (s2 / n + s2 * s2 / (2 * n)) AS vm FROM mm)
SELECT v.experiment, v.variant, v.m AS mean_variant, c.m AS mean_control, v.m - c.m AS estimate,
       sqrt(v.vm + c.vm) AS std_error, v.n AS n_variant, c.n AS n_control
FROM vv v JOIN vv c ON v.experiment = c.experiment AND c.variant = 'control'
WHERE v.variant <> 'control'
"""

MINIMUM_DETECTABLE_EFFECT_SQL = UNITS_SQL + """,
s AS (
  SELECT experiment, count(*) AS n, avg(CASE WHEN variant <> 'control' THEN 1.0 ELSE 0.0 END) AS p,
         coalesce(corr(value, pre_value) * corr(value, pre_value), 0.0) AS r2, stddev_samp(value) AS sd
  FROM units WHERE value IS NOT NULL GROUP BY experiment)
SELECT experiment, n, p, r2, sd,
       (1.959963984540054 + 0.8416212335729143) * sqrt((1 - r2) / (p * (1 - p) * n)) AS mde_std,
       (1.959963984540054 + 0.8416212335729143) * sqrt((1 - r2) / (p * (1 - p) * n)) * sd AS mde
FROM s
"""

METRIC_DESCRIBE_SQL = UNITS_SQL + """,
u AS (SELECT * FROM units WHERE value IS NOT NULL),
m AS (SELECT experiment, variant, avg(value) AS mean FROM u GROUP BY ALL),
c AS (
  SELECT u.experiment, u.variant, count(*) AS n, avg(u.value) AS mean, stddev_samp(u.value) AS sd,
         min(u.value) AS min, quantile_cont(u.value, 0.25) AS q1, quantile_cont(u.value, 0.5) AS median,
         quantile_cont(u.value, 0.75) AS q3, max(u.value) AS max,
         avg(power(u.value - m.mean, 2)) AS m2, avg(power(u.value - m.mean, 3)) AS m3,
         avg(power(u.value - m.mean, 4)) AS m4
  FROM u JOIN m USING (experiment, variant) GROUP BY ALL)
SELECT experiment, variant, n, mean, sd, min, q1, median, q3, max, sd / sqrt(n) AS sem,
       m3 / power(m2, 1.5) AS skew, m4 / (m2 * m2) - 3 AS kurtosis
FROM c
"""


def cauchy_location_mle(spark: SparkSession, data_dir: str, max_iter: int = 100) -> DataFrame:
    """Cauchy maximum-likelihood location of the per-user spend change, per experiment.

    The scale is fixed at half the interquartile range of the change; Newton
    steps on the location start at the median.  Each step is one grouped
    aggregation of the score and its derivative.  Errors: 1/sqrt(J) from the
    observed information J and the sandwich sqrt(sum score^2)/J.
    """
    units = units_only(spark, data_dir).where(F.col("value").isNotNull() & F.col("pre_value").isNotNull()) \
        .select("experiment", (F.col("value") - F.col("pre_value")).alias("d")).cache()
    q = exact_quantiles(units, ["experiment"], "d", [0.25, 0.5, 0.75]).collect()
    qs: dict = {}
    for r in q:
        qs.setdefault(r["experiment"], {})[r["p"]] = r["q"]
    state = {e: (v[0.5], max((v[0.75] - v[0.25]) / 2, 1e-12)) for e, v in qs.items()}
    for _ in range(max_iter):
        tab = spark.createDataFrame([(e, float(m), float(g)) for e, (m, g) in state.items()],
                                    "experiment string, m double, g double")
        u = units.join(F.broadcast(tab), "experiment").withColumn("u", F.col("d") - F.col("m"))
        den = F.col("g") * F.col("g") + F.col("u") * F.col("u")
        s = u.groupBy("experiment").agg(F.sum(2 * F.col("u") / den).alias("score"),
                                        F.sum(2 * (F.col("g") ** 2 - F.col("u") ** 2) / (den * den)).alias("info"),
                                        F.sum((2 * F.col("u") / den) ** 2).alias("s2"),
                                        F.count(F.lit(1)).alias("n")).collect()
        moved = 0.0
        res = {}
        for r in s:
            m, g = state[r["experiment"]]
            step = r["score"] / r["info"] if r["info"] > 0 else 0.0
            state[r["experiment"]] = (m + step, g)
            moved = max(moved, abs(step) / (abs(m) + g))
            res[r["experiment"]] = r
        if moved < 1e-12:
            break
    units.unpersist()
    rows = []
    for e, r in res.items():
        m, g = state[e]
        info = r["info"]
        rows.append((e, float(m), float(g), 1 / math.sqrt(info) if info > 0 else None,
                     math.sqrt(r["s2"]) / info if info > 0 else None, int(r["n"])))
    return spark.createDataFrame(rows, "experiment string, location double, scale double, se_information double, "
                                       "se_sandwich double, n bigint")


def _block_sums(lo, hi, n):
    """Sums of m_i and m_i^2 for ranks lo..hi, m_i = inverse normal of (i - 3/8)/(n + 1/4).

    Small blocks are summed term by term; a long block of tied values uses the
    integral of the inverse normal (and of its square) over the block's
    probability range, which is what the terms sample.
    """
    if hi - lo < 5000:
        i = np.arange(lo, hi + 1, dtype="float64")
        m = np.array([dist.norm_ppf(p) for p in (i - 0.375) / (n + 0.25)])
        return float(m.sum()), float((m * m).sum())
    p1, p2 = (lo - 0.875) / (n + 0.25), (hi + 0.125) / (n + 0.25)
    z1, z2 = dist.norm_ppf(p1), dist.norm_ppf(p2)
    s1 = (n + 0.25) * (dist.norm_pdf(z1) - dist.norm_pdf(z2))
    s2 = (n + 0.25) * ((p2 - z2 * dist.norm_pdf(z2)) - (p1 - z1 * dist.norm_pdf(z1)))
    return float(s1), float(s2)


def metric_normality_shapiro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shapiro-Wilk W of unit spend per experiment and variant (Royston's weights).

    Ranks come from the bucketed mid-rank scan; each distinct value carries the
    sum of the weights of the ranks it occupies, so the weighted order-statistic
    sum is one grouped aggregation.  The p-value uses Royston's normalising
    transformation for 12 <= n <= 5000 and is null outside that range.
    """
    from estimark.operators.scan import midranks
    import pandas as pd
    units = units_only(spark, data_dir).where(F.col("value").isNotNull())
    r = midranks(units, GROUP, "value")
    sizes = r.groupBy(*GROUP).agg(F.sum("n").alias("group_size"))
    blocks = r.join(sizes, GROUP).select(*GROUP, "value", "n", "before_n", "group_size")

    def per_group(pdf: pd.DataFrame) -> pd.DataFrame:
        n_tot = int(pdf["group_size"].iloc[0])
        pdf = pdf.sort_values("value")
        los = (pdf["before_n"] + 1).astype(int).to_numpy()
        his = (pdf["before_n"] + pdf["n"]).astype(int).to_numpy()
        vals = pdf["value"].to_numpy(dtype="float64")
        cnt = pdf["n"].to_numpy(dtype="float64")
        sums = [_block_sums(lo, hi, n_tot) for lo, hi in zip(los, his)]
        ms = np.array([s[0] for s in sums])
        mm = float(sum(s[1] for s in sums))
        key = {c: pdf[c].iloc[0] for c in GROUP}
        if n_tot < 3:
            return pd.DataFrame([{**key, "n": n_tot, "w_stat": None, "p_value": None}])
        m_n = dist.norm_ppf((n_tot - 0.375) / (n_tot + 0.25))
        m_n1 = dist.norm_ppf((n_tot - 1 - 0.375) / (n_tot + 0.25))
        u = 1 / math.sqrt(n_tot)
        a_n = m_n / math.sqrt(mm) + 0.221157 * u - 0.147981 * u ** 2 - 2.071190 * u ** 3 + 4.434685 * u ** 4 \
            - 2.706056 * u ** 5
        a_n1 = m_n1 / math.sqrt(mm) + 0.042981 * u - 0.293762 * u ** 2 - 1.752461 * u ** 3 + 5.682633 * u ** 4 \
            - 3.582633 * u ** 5
        phi = (mm - 2 * m_n ** 2 - 2 * m_n1 ** 2) / (1 - 2 * a_n ** 2 - 2 * a_n1 ** 2)
        # weights by rank: ends fixed, the rest m_i / sqrt(phi); correct the blocks holding ranks 1, 2, n-1, n
        total = float((vals * ms).sum()) / math.sqrt(phi)
        ends = {1: -a_n, 2: -a_n1, n_tot - 1: a_n1, n_tot: a_n}
        for rank, a in ends.items():
            j = int(np.searchsorted(his, rank))
            m_r = dist.norm_ppf((rank - 0.375) / (n_tot + 0.25))
            total += vals[j] * (a - m_r / math.sqrt(phi))
        mean = float((vals * cnt).sum() / n_tot)
        ss = float((cnt * (vals - mean) ** 2).sum())
        w = total * total / ss if ss > 0 else None
        p = None
        if w is not None and 12 <= n_tot <= 5000 and w < 1:
            ln = math.log(n_tot)
            mu = 0.0038915 * ln ** 3 - 0.083751 * ln ** 2 - 0.31082 * ln - 1.5861
            sig = math.exp(0.0030302 * ln ** 2 - 0.082676 * ln - 0.4803)
            p = dist.norm_sf((math.log(1 - w) - mu) / sig)
        return pd.DataFrame([{**key, "n": n_tot, "w_stat": w, "p_value": p}])

    return blocks.groupBy(*GROUP).applyInPandas(
        per_group, "experiment string, variant string, n bigint, w_stat double, p_value double")


def aa_estimator_calibration(spark: SparkSession, data_dir: str, reps: int = 200, blocks: int = 4096,
                             seed: int = 31) -> DataFrame:
    """Bias, variance and 95% coverage of effect estimators over placebo re-randomisations of real users.

    Units of each experiment are spread over hash blocks and reduced to block
    sums of spend and pre-period spend (one grouped pass).  Each replicate
    assigns blocks to a placebo arm by a seeded draw, so a replicate costs
    ``blocks`` operations whatever the number of users; blocks are random
    partitions of the users, so block assignment reproduces the unit-level
    randomisation distribution of the mean difference.  The true effect is
    zero, so the mean estimate is the bias.  Estimators: difference in means
    and the pre-period (CUPED) adjustment with the pooled slope.
    """
    import zlib

    import pandas as pd
    units = units_only(spark, data_dir).where(F.col("value").isNotNull() & F.col("pre_value").isNotNull())
    bid = (F.abs(F.xxhash64("user_id", F.lit(f"aa{seed}"))) % blocks).cast("int")
    y, x = F.col("value"), F.col("pre_value")
    bs = units.groupBy("experiment", bid.alias("b")).agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.sum(y).alias("sy"), F.sum(y * y).alias("syy"),
        F.sum(x).alias("sx"), F.sum(x * x).alias("sxx"), F.sum(x * y).alias("sxy"))

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        exp = pdf["experiment"].iloc[0]
        rng = np.random.default_rng([seed, zlib.crc32(exp.encode())])
        v = {c: pdf[c].to_numpy(dtype="float64") for c in ("n", "sy", "syy", "sx", "sxx", "sxy")}
        n = v["n"].sum()
        xbar, ybar = v["sx"].sum() / n, v["sy"].sum() / n
        theta = (v["sxy"].sum() - n * xbar * ybar) / (v["sxx"].sum() - n * xbar * xbar)
        # adjusted outcome y - theta (x - xbar): its block sums and sums of squares
        sa = v["sy"] - theta * (v["sx"] - v["n"] * xbar)
        saa = (v["syy"] - 2 * theta * (v["sxy"] - xbar * v["sy"])
               + theta ** 2 * (v["sxx"] - 2 * xbar * v["sx"] + v["n"] * xbar * xbar))
        assign = rng.random((reps, len(v["n"]))) < 0.5
        out = []
        for name, s1, s2 in (("difference_in_means", v["sy"], v["syy"]), ("cuped", sa, saa)):
            n1 = assign @ v["n"]
            n0 = n - n1
            t1, t0 = assign @ s1, s1.sum() - assign @ s1
            q1, q0 = assign @ s2, s2.sum() - assign @ s2
            m1, m0 = t1 / n1, t0 / n0
            var1 = (q1 - n1 * m1 * m1) / (n1 - 1)
            var0 = (q0 - n0 * m0 * m0) / (n0 - 1)
            est = m1 - m0
            se = np.sqrt(var1 / n1 + var0 / n0)
            cover = np.abs(est) <= 1.959963984540054 * se
            out.append((exp, name, reps, float(est.mean()), float(est.var(ddof=1)), float(cover.mean()),
                        float(se.mean())))
        base = out[0][4]
        return pd.DataFrame([(*o, 1 - o[4] / base if base > 0 else None) for o in out],
                            columns=["experiment", "estimator", "reps", "bias", "variance", "coverage", "mean_se",
                                     "variance_reduction"])

    return bs.groupBy("experiment").applyInPandas(
        run, "experiment string, estimator string, reps int, bias double, variance double, coverage double, "
             "mean_se double, variance_reduction double")
