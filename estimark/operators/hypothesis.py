"""Hypothesis tests, effect sizes and resampling on grouped data.

Each test reduces the rows to per-group moments (or per-distinct-value counts
for rank tests) with partial aggregation, then computes the statistic on that
small table.  Distribution tails run in Arrow UDFs on the result rows.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estimark.functions import tails
from estimark.functions.columns import poisson1, uniform
from estimark.operators.scan import exact_quantiles, midranks, prefix_sums, value_counts


def versus_control(df: DataFrame, by: Sequence[str], arm: str, control: str,
                   cmp_name: str = "variant") -> DataFrame:
    """Stack each non-control arm with a copy of its control rows.

    Output adds ``t`` (1 for the arm, 0 for control) and ``cmp_name`` naming
    the compared arm, so that one grouped pass serves every arm-vs-control
    comparison.  Control rows are repeated once per compared arm (the arm
    count is a design constant, not a data size).
    """
    arms = df.where(F.col(arm) != control).select(*by, F.col(arm).alias("__cmp")).distinct()
    treated = df.where(F.col(arm) != control).withColumn("__cmp", F.col(arm)).withColumn("t", F.lit(1))
    ctrl = df.where(F.col(arm) == control).join(arms, list(by), "inner").withColumn("t", F.lit(0))
    both = treated.unionByName(ctrl).drop(arm)
    return both.withColumnRenamed("__cmp", cmp_name)


def moments(df: DataFrame, by: Sequence[str], y: str) -> DataFrame:
    """n, mean and sample variance of ``y`` (non-null rows) per group."""
    v = F.col(y).cast("double")
    return df.where(v.isNotNull()).groupBy(*by).agg(
        F.count(v).alias("n"), F.avg(v).alias("mean"), F.var_samp(v).alias("var"))


def welch_test(df: DataFrame, by: Sequence[str], y: str, level: float = 0.95) -> DataFrame:
    """Welch t test of arm t=1 against t=0 within ``by`` (input from :func:`versus_control`)."""
    m = moments(df, list(by) + ["t"], y)
    a = m.where("t = 1").select(*by, F.col("n").alias("n_variant"), F.col("mean").alias("mean_variant"),
                                F.col("var").alias("var_variant"))
    b = m.where("t = 0").select(*by, F.col("n").alias("n_control"), F.col("mean").alias("mean_control"),
                                F.col("var").alias("var_control"))
    j = a.join(b, list(by), "inner")
    se2 = F.col("var_variant") / F.col("n_variant") + F.col("var_control") / F.col("n_control")
    dfw = (se2 * se2) / (
        F.pow(F.col("var_variant") / F.col("n_variant"), 2) / (F.col("n_variant") - 1)
        + F.pow(F.col("var_control") / F.col("n_control"), 2) / (F.col("n_control") - 1))
    j = j.withColumn("diff", F.col("mean_variant") - F.col("mean_control")) \
        .withColumn("__se", F.sqrt(se2)) \
        .withColumn("t_stat", F.try_divide(F.col("diff"), F.col("__se"))) \
        .withColumn("df", dfw)
    j = j.withColumn("p_value", tails.t_two_sided_p("t_stat", "df")) \
        .withColumn("__q", tails.t_quantile(F.lit(0.5 + level / 2), F.col("df")))
    return j.withColumn("ci_low", F.col("diff") - F.col("__q") * F.col("__se")) \
        .withColumn("ci_high", F.col("diff") + F.col("__q") * F.col("__se")) \
        .drop("__se", "__q", "var_variant", "var_control")


def anova_one_way(df: DataFrame, by: Sequence[str], group: str, y: str) -> DataFrame:
    """One-way ANOVA per ``by``: sums of squares, F, p-value and eta squared."""
    m = moments(df, list(by) + [group], y).withColumn("__ss", (F.col("n") - 1) * F.coalesce(F.col("var"), F.lit(0.0)))
    s = m.groupBy(*by).agg(
        F.count(F.lit(1)).cast("int").alias("k"), F.sum("n").alias("n"),
        F.sum(F.col("n") * F.col("mean")).alias("__sy"), F.sum("__ss").alias("ss_within"),
        F.sum(F.col("n") * F.col("mean") * F.col("mean")).alias("__sny2"))
    s = s.withColumn("ss_between", F.greatest(F.col("__sny2") - F.col("__sy") * F.col("__sy") / F.col("n"), F.lit(0.0))) \
        .withColumn("df_between", (F.col("k") - 1).cast("int")) \
        .withColumn("df_within", (F.col("n") - F.col("k")).cast("long"))
    s = s.withColumn("f_stat", F.try_divide(F.col("ss_between") / F.col("df_between"),
                                            F.col("ss_within") / F.col("df_within")))
    s = s.withColumn("p_value", tails.f_upper_p("f_stat", F.col("df_between").cast("double"),
                                                F.col("df_within").cast("double"))) \
        .withColumn("eta_sq", F.try_divide(F.col("ss_between"), F.col("ss_between") + F.col("ss_within")))
    return s.drop("__sy", "__sny2")


def tukey_hsd(df: DataFrame, by: Sequence[str], group: str, y: str, alpha: float = 0.05) -> DataFrame:
    """Tukey-Kramer comparisons of all group pairs using the studentised range."""
    m = moments(df, list(by) + [group], y)
    an = anova_one_way(df, by, group, y).select(*by, "k", "df_within",
                                                (F.col("ss_within") / F.col("df_within")).alias("mse"))
    a = m.select(*by, F.col(group).alias("group_a"), F.col("n").alias("n_a"), F.col("mean").alias("mean_a"))
    b = m.select(*by, F.col(group).alias("group_b"), F.col("n").alias("n_b"), F.col("mean").alias("mean_b"))
    pairs = a.join(b, list(by)).where(F.col("group_a") < F.col("group_b")).join(an, list(by))
    pairs = pairs.withColumn("diff", F.col("mean_b") - F.col("mean_a")) \
        .withColumn("se", F.sqrt(F.col("mse") / 2 * (1 / F.col("n_a") + 1 / F.col("n_b")))) \
        .withColumn("q_stat", F.abs(F.col("diff")) / F.col("se"))
    crit = an.select(*by, tails.tukey_quantile(F.lit(1 - alpha), F.col("k").cast("double"),
                                               F.col("df_within").cast("double")).alias("__qc"))
    pairs = pairs.join(crit, list(by)).withColumn(
        "p_value", tails.tukey_upper_p("q_stat", F.col("k").cast("double"), F.col("df_within").cast("double")))
    return pairs.select(*by, "group_a", "group_b", "diff", "se", "q_stat", "p_value",
                        (F.col("diff") - F.col("__qc") * F.col("se")).alias("ci_low"),
                        (F.col("diff") + F.col("__qc") * F.col("se")).alias("ci_high"),
                        (F.col("p_value") < alpha).alias("reject"))


def levene_median(df: DataFrame, by: Sequence[str], group: str, y: str) -> DataFrame:
    """Brown-Forsythe/Levene test: one-way ANOVA of |y - group median|."""
    med = exact_quantiles(df, list(by) + [group], y, [0.5]).select(*by, group, F.col("q").alias("__med"))
    dev = df.where(F.col(y).isNotNull()).join(med, list(by) + [group]) \
        .withColumn("__absdev", F.abs(F.col(y) - F.col("__med")))
    an = anova_one_way(dev, by, group, "__absdev")
    return an.select(*by, F.lit("levene").alias("test"), F.col("f_stat").alias("statistic"),
                     F.col("df_between").cast("int").alias("df1"), F.col("df_within").cast("long").alias("df2"),
                     F.col("p_value"))


def bartlett(df: DataFrame, by: Sequence[str], group: str, y: str) -> DataFrame:
    """Bartlett's chi-squared test of equal variances."""
    m = moments(df, list(by) + [group], y)
    s = m.groupBy(*by).agg(
        F.count(F.lit(1)).alias("k"), F.sum("n").alias("N"),
        F.sum((F.col("n") - 1) * F.col("var")).alias("__pooled_ss"),
        F.sum((F.col("n") - 1) * F.log(F.col("var"))).alias("__slv"),
        F.sum(1.0 / (F.col("n") - 1)).alias("__sinv"))
    nk = F.col("N") - F.col("k")
    stat = (nk * F.log(F.col("__pooled_ss") / nk) - F.col("__slv")) / (
        1 + (F.col("__sinv") - 1 / nk) / (3 * (F.col("k") - 1)))
    s = s.withColumn("statistic", stat)
    return s.select(*by, F.lit("bartlett").alias("test"), "statistic",
                    (F.col("k") - 1).cast("int").alias("df1"), F.lit(None).cast("long").alias("df2"),
                    tails.chi2_upper_p("statistic", (F.col("k") - 1).cast("double")).alias("p_value"))


def mann_whitney(df: DataFrame, by: Sequence[str], y: str) -> DataFrame:
    """Rank-sum test of t=1 against t=0 within ``by``, tie-corrected normal approximation."""
    r = midranks(df.where(F.col(y).isNotNull()), by, y,
                 {"n_v": F.col("t"), "n_c": 1 - F.col("t")})
    s = r.groupBy(*by).agg(
        F.sum("n_v").alias("n_variant"), F.sum("n_c").alias("n_control"),
        F.sum(F.col("n_v") * F.col("midrank")).alias("__rv"),
        F.sum(F.pow(F.col("n").cast("double"), 3) - F.col("n")).alias("__ties"))
    nv, nc = F.col("n_variant").cast("double"), F.col("n_control").cast("double")
    N = nv + nc
    u = F.col("__rv") - nv * (nv + 1) / 2.0
    var = nv * nc / 12.0 * ((N + 1) - F.col("__ties") / (N * (N - 1)))
    s = s.withColumn("u_stat", u).withColumn("z", (F.col("u_stat") - nv * nc / 2.0) / F.sqrt(var))
    return s.select(*by, F.col("n_variant").cast("long").alias("n_variant"),
                    F.col("n_control").cast("long").alias("n_control"), "u_stat", "z",
                    tails.normal_two_sided_p("z").alias("p_value"),
                    (2 * F.col("u_stat") / (nv * nc) - 1).alias("rank_biserial"))


def signed_rank(df: DataFrame, by: Sequence[str], d: str) -> DataFrame:
    """Wilcoxon signed-rank test of differences ``d`` (zeros dropped, mid-ranks, normal p)."""
    nz = df.where(F.col(d).isNotNull() & (F.col(d) != 0)).withColumn("__abs", F.abs(F.col(d)))
    r = midranks(nz, by, "__abs", {"__pos": F.when(F.col(d) > 0, 1).otherwise(0)})
    s = r.groupBy(*by).agg(F.sum("n").alias("m"), F.sum(F.col("__pos") * F.col("midrank")).alias("statistic"),
                           F.sum(F.pow(F.col("n").cast("double"), 3) - F.col("n")).alias("__ties"))
    m = F.col("m").cast("double")  # the cube of a long overflows beyond two million units
    z = (F.col("statistic") - m * (m + 1) / 4.0) / F.sqrt(m * (m + 1) * (2 * m + 1) / 24.0 - F.col("__ties") / 48.0)
    return s.select(*by, F.col("m").cast("long").alias("n"), "statistic", F.lit(None).cast("double").alias("df"),
                    tails.normal_two_sided_p(z).alias("p_value"))


def paired_t(df: DataFrame, by: Sequence[str], d: str) -> DataFrame:
    m = moments(df, by, d)
    stat = F.col("mean") / (F.sqrt(F.col("var")) / F.sqrt(F.col("n")))
    return m.select(*by, F.col("n").cast("long").alias("n"), stat.alias("statistic"),
                    (F.col("n") - 1).cast("double").alias("df")) \
        .withColumn("p_value", tails.t_two_sided_p("statistic", "df"))


def describe(df: DataFrame, by: Sequence[str], y: str) -> DataFrame:
    """n, mean, sd, min, quartiles, max, SEM, skewness and excess kurtosis per group."""
    v = F.col(y).cast("double")
    base = df.where(v.isNotNull()).groupBy(*by).agg(
        F.count(v).alias("n"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("sd"),
        F.min(v).alias("min"), F.max(v).alias("max"),
        F.skewness(v).alias("skew"), (F.kurtosis(v)).alias("kurtosis"))
    q = exact_quantiles(df, by, y, [0.25, 0.5, 0.75])
    qw = q.groupBy(*by).agg(F.max(F.when(F.col("p") == 0.25, F.col("q"))).alias("q1"),
                            F.max(F.when(F.col("p") == 0.5, F.col("q"))).alias("median"),
                            F.max(F.when(F.col("p") == 0.75, F.col("q"))).alias("q3"))
    out = base.join(qw, list(by), "left")
    return out.select(*by, "n", "mean", "sd", "min", "q1", "median", "q3", "max",
                      (F.col("sd") / F.sqrt(F.col("n"))).alias("sem"), "skew", "kurtosis")


def ks_normal(df: DataFrame, by: Sequence[str], y: str) -> DataFrame:
    """KS distance to a normal with the sample mean and sd, and the Berry-Esseen bound."""
    v = F.col(y).cast("double")
    data = df.where(v.isNotNull()).select(*by, v.alias("__y"))
    mom = data.groupBy(*by).agg(F.count("__y").alias("n"), F.avg("__y").alias("mean"),
                                F.stddev_samp("__y").alias("sd"), F.stddev_pop("__y").alias("__sdp"))
    third = data.join(mom.select(*by, "mean"), list(by)).groupBy(*by).agg(
        F.avg(F.pow(F.abs(F.col("__y") - F.col("mean")), 3)).alias("__rho"))
    vc = value_counts(data, by, "__y")
    ps = prefix_sums(vc, by, "__y", ["n"]).join(mom.select(*by, F.col("n").alias("__N"), "mean", "sd"), list(by))
    z = (F.col("__y") - F.col("mean")) / F.col("sd")
    ps = ps.withColumn("__cdf", tails.normal_cdf(z))
    gap = F.greatest(F.abs(F.col("__cdf") - F.col("before_n") / F.col("__N")),
                     F.abs((F.col("before_n") + F.col("n")) / F.col("__N") - F.col("__cdf")))
    ks = ps.groupBy(*by).agg(F.max(gap).alias("ks_stat"))
    out = mom.join(ks, list(by)).join(third, list(by))
    return out.select(*by, "n", "mean", "sd", "ks_stat",
                      (0.4748 * F.col("__rho") / (F.pow(F.col("__sdp"), 3) * F.sqrt(F.col("n")))).alias("berry_esseen"))


def jackknife_mean_variance(df: DataFrame, by: Sequence[str], y: str) -> DataFrame:
    """Leave-one-out jackknife of the mean and the sample variance, from group totals.

    Each leave-one-out statistic follows from the group totals minus the row, so
    two aggregations replace n refits.  Deviations from the full-sample value are
    summed (not raw values) to keep precision.
    """
    v = F.col(y).cast("double")
    data = df.where(v.isNotNull()).select(*by, v.alias("__y"))
    tot = data.groupBy(*by).agg(F.count("__y").alias("n"), F.sum("__y").alias("__s1"),
                                F.avg("__y").alias("__mean"), F.var_samp("__y").alias("__var"))
    j = data.join(tot, list(by))
    n = F.col("n")
    mean_i = (F.col("__s1") - F.col("__y")) / (n - 1)
    # variance without row i: (SS - (n/(n-1)) (y - mean)^2) / (n - 2)
    dev = F.col("__y") - F.col("__mean")
    var_i = ((n - 1) * F.col("__var") - n / (n - 1) * dev * dev) / (n - 2)
    j = j.withColumn("__dm", mean_i - F.col("__mean")).withColumn("__dv", var_i - F.col("__var"))
    agg = j.groupBy(*by).agg(F.first("n").alias("n"), F.first("__mean").alias("__mean"),
                             F.first("__var").alias("__var"),
                             F.sum("__dm").alias("__sdm"), F.sum(F.col("__dm") * F.col("__dm")).alias("__sdm2"),
                             F.sum("__dv").alias("__sdv"), F.sum(F.col("__dv") * F.col("__dv")).alias("__sdv2"))
    rows = []
    for stat, theta, s1, s2 in (("mean", "__mean", "__sdm", "__sdm2"), ("variance", "__var", "__sdv", "__sdv2")):
        ss = F.col(s2) - F.col(s1) * F.col(s1) / n
        se = F.sqrt((n - 1) / n * F.greatest(ss, F.lit(0.0)))
        mean_theta_i = F.col(theta) + F.col(s1) / n
        pseudo = n * F.col(theta) - (n - 1) * mean_theta_i
        rows.append(agg.select(*by, F.lit(stat).alias("statistic"), F.col("n").cast("long").alias("n"),
                               F.col(theta).alias("theta"), se.alias("se"), pseudo.alias("pseudo_mean")))
    return rows[0].unionByName(rows[1])


def beta_posterior(df: DataFrame, by: Sequence[str], success: str, a0: float = 1.0, b0: float = 1.0,
                   level: float = 0.95) -> DataFrame:
    s = df.groupBy(*by).agg(F.sum(F.when(F.col(success) == 1, 1).otherwise(0)).alias("__s"),
                            F.count(F.lit(1)).alias("__n"))
    s = s.withColumn("a", F.lit(a0) + F.col("__s")).withColumn("b", F.lit(b0) + F.col("__n") - F.col("__s"))
    lo, hi = (1 - level) / 2, 1 - (1 - level) / 2
    return s.select(*by, F.col("a").cast("double").alias("a"), F.col("b").cast("double").alias("b"),
                    (F.col("a") / (F.col("a") + F.col("b"))).alias("post_mean"),
                    tails.beta_quantile(F.lit(lo), F.col("a").cast("double"), F.col("b").cast("double")).alias("ci_low"),
                    tails.beta_quantile(F.lit(hi), F.col("a").cast("double"), F.col("b").cast("double")).alias("ci_high"))


def cohen_d(df: DataFrame, by: Sequence[str], y: str) -> DataFrame:
    """Cohen's d of t=1 against t=0 with the pooled sample standard deviation."""
    m = moments(df, list(by) + ["t"], y)
    a = m.where("t = 1").select(*by, F.col("n").alias("n1"), F.col("mean").alias("m1"), F.col("var").alias("v1"))
    b = m.where("t = 0").select(*by, F.col("n").alias("n0"), F.col("mean").alias("m0"), F.col("var").alias("v0"))
    j = a.join(b, list(by))
    pooled = F.sqrt(((F.col("n1") - 1) * F.col("v1") + (F.col("n0") - 1) * F.col("v0")) /
                    (F.col("n1") + F.col("n0") - 2))
    j = j.withColumn("pooled_sd", pooled)
    return j.select(*by, "pooled_sd", F.when(F.col("pooled_sd") > 0,
                                             (F.col("m1") - F.col("m0")) / F.col("pooled_sd")).alias("cohen_d"))


def block_bootstrap_diff(df: DataFrame, by: Sequence[str], unit_key: Sequence[str], y: str,
                         reps: int = 1000, seed: int = 0, blocks: int = 1024) -> DataFrame:
    """Bootstrap of the difference in means (t=1 minus t=0) over hash blocks of units.

    Units are assigned to ``blocks`` random blocks per arm by a hash of their
    key, and each block is reduced to (count, sum) in one grouped pass.  Blocks
    are independent and identically distributed, so resampling blocks with
    Poisson(1) weights is a valid bootstrap of the mean; when an arm has fewer
    units than blocks it is the ordinary unit bootstrap.  The replicate work
    is ``reps x blocks`` per comparison whatever the data size, and runs in one
    vectorised task per comparison.  Weights come from a generator seeded by
    the comparison key and ``seed``, so the same seed gives the same output.
    """
    import zlib

    import numpy as np
    import pandas as pd

    data = df.where(F.col(y).isNotNull())
    bid = (F.abs(F.xxhash64(*[F.col(k) for k in unit_key], F.lit(f"blk{seed}"))) % blocks).cast("int")
    bl = data.groupBy(*by, "t", bid.alias("__b")).agg(
        F.count(F.lit(1)).alias("__n"), F.sum(F.col(y).cast("double")).alias("__s"))
    by = list(by)

    def run(key, pdf):
        rng = np.random.default_rng([seed, zlib.crc32("\x1f".join(map(str, key)).encode())])
        means, est = [], []
        for arm in (1, 0):
            part = pdf[pdf["t"] == arm]
            n = part["__n"].to_numpy(dtype="float64")
            s = part["__s"].to_numpy(dtype="float64")
            w = rng.poisson(1.0, size=(reps, len(n))).astype("float64")
            den = w @ n
            with np.errstate(invalid="ignore", divide="ignore"):
                means.append(np.where(den > 0, (w @ s) / den, np.nan))
            est.append(s.sum() / n.sum() if n.sum() > 0 else np.nan)
        d = means[0] - means[1]
        d = d[~np.isnan(d)]
        row = dict(zip(by, key))
        row.update(estimate=est[0] - est[1],
                   se_boot=float(np.std(d, ddof=1)) if len(d) > 1 else None,
                   ci_low=float(np.percentile(d, 2.5)) if len(d) else None,
                   ci_high=float(np.percentile(d, 97.5)) if len(d) else None,
                   reps=int(len(d)))
        return pd.DataFrame([row])

    types = {f.name: f.dataType.simpleString() for f in bl.schema.fields}
    schema = ", ".join([f"`{b}` {types[b]}" for b in by] +
                       ["estimate double", "se_boot double", "ci_low double", "ci_high double", "reps int"])
    return bl.groupBy(*by).applyInPandas(run, schema)
