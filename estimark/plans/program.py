"""Programme evaluation on the person table: cleaning, propensity scores, matching and weighting.

The flow is raw rows -> validated persons -> logistic propensity model ->
effect estimators.  Every estimator reduces the persons to a handful of
aggregates; the matching estimator is a distributed two-sided as-of join on
the propensity logit (see :mod:`estimark.operators.matching`).
"""

from __future__ import annotations

import math
import os

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estimark.functions.columns import nan_to_null, sigmoid
from estimark.operators import glm
from estimark.operators import linear as L
from estimark.operators.matching import nearest_match
from estimark.operators.scan import exact_quantiles, prefix_sums
from estimark.sources.tables import read_table

BINARY = ["treat", "black", "hispan", "married", "nodegree"]
EARNINGS = ["re74", "re75", "re78"]
COVARIATES = ["age", "educ", "black", "hispan", "married", "nodegree", "re74", "re75"]
COLUMNS = ["person_id", "treat", "age", "educ", "black", "hispan", "married", "nodegree",
           "re74", "re75", "re78", "site"]


def _normalised(raw: DataFrame) -> DataFrame:
    cols = []
    for c in COLUMNS:
        if c in EARNINGS:
            cols.append(nan_to_null(F.col(c)).alias(c))
        elif c == "site":
            cols.append(F.lower(F.trim(F.col(c))).alias(c))
        else:
            cols.append(F.col(c))
    return raw.select(*cols)


def _reasons(df: DataFrame) -> DataFrame:
    checks = [F.when(~F.col(c).isin(0, 1) | F.col(c).isNull(), F.lit(f"{c} not 0/1")) for c in BINARY]
    checks.append(F.when(~F.col("educ").between(0, 25) | F.col("educ").isNull(), F.lit("educ out of range")))
    checks.append(F.when(F.col("age").isNotNull() & ~F.col("age").between(0, 120), F.lit("age out of range")))
    checks += [F.when(F.col(c) < 0, F.lit(f"{c} negative")) for c in EARNINGS]
    return df.withColumn("reason", F.concat_ws("; ", *checks))


def validate_persons(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean persons, quarantined rows with a reason) from raw person rows.

    Exact repeats collapse (after NaN earnings become null and site text is
    normalised); rows failing a range rule are quarantined; a person left with
    two different valid rows is quarantined whole.
    """
    rows = _normalised(raw).dropDuplicates()
    checked = _reasons(rows)
    bad = checked.where(F.col("reason") != "")
    good = checked.where(F.col("reason") == "").drop("reason")
    per_person = good.groupBy("person_id").agg(F.count(F.lit(1)).alias("__versions"))
    conflicted = good.join(per_person.where("__versions > 1"), "person_id", "left_semi") \
        .withColumn("reason", F.lit("conflicting rows for person"))
    clean = good.join(per_person.where("__versions > 1"), "person_id", "left_anti")
    quarantine = bad.unionByName(conflicted)
    return clean.select(*COLUMNS), quarantine


def clean_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_persons(read_table(spark, data_dir, "trial_units"))[0]


def program_units_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated persons: one row per person, every input column, site normalised."""
    return clean_persons(spark, data_dir)


def run_program_units_ingest(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Write the clean persons and the quarantine table as Parquet and report counts."""
    raw = read_table(spark, data_dir, "trial_units")
    clean, quarantine = validate_persons(raw)
    clean.write.mode("overwrite").parquet(os.path.join(out_dir, "persons"))
    quarantine.write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine"))
    n_read = raw.count()
    n_distinct = raw.dropDuplicates().count()
    written = spark.read.parquet(os.path.join(out_dir, "persons")).count()
    return {"read": n_read, "repeated": n_read - n_distinct,
            "quarantined": spark.read.parquet(os.path.join(out_dir, "quarantine")).count(),
            "written": written}


# ----------------------------------------------------------------------------- propensity
def propensity_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean persons with complete covariates, ``e`` and ``logit_e`` appended."""
    persons = clean_persons(spark, data_dir)
    used = persons.dropna(subset=COVARIATES).persist(StorageLevel.MEMORY_AND_DISK)  # read by every later pass
    fit = glm.fit_logistic(used, "treat", COVARIATES).settled()
    eta = glm.linear_predictor(fit, COVARIATES)
    return used.withColumn("logit_e", eta).withColumn("e", sigmoid(eta))


def program_propensity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpenalised logistic propensity of programme take-up and its logit per person."""
    p = propensity_frame(spark, data_dir)
    return p.select("person_id", "treat", "e", "logit_e")


def program_matching_att(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effect on the treated by 1-nearest-neighbour matching on the logit with a 0.2 sd caliper."""
    p = propensity_frame(spark, data_dir)
    sd = p.agg(F.stddev_samp("logit_e")).first()[0]
    caliper = 0.2 * sd
    pairs = nearest_match(p, "person_id", "treat", "logit_e", caliper, extra=["re78"])
    n_treated = p.where("treat = 1").count()
    agg = pairs.agg(
        F.avg(F.col("re78") - F.col("match_re78")).alias("att"),
        (F.stddev_samp(F.col("re78") - F.col("match_re78")) / F.sqrt(F.count(F.lit(1)))).alias("std_error"),
        F.count(F.lit(1)).alias("n_pairs"),
        F.count_distinct("match_id").alias("n_controls_used"))
    return agg.select("att", "std_error", F.lit(n_treated).cast("long").alias("n_treated"),
                      F.col("n_pairs").cast("long").alias("n_pairs"),
                      F.col("n_controls_used").cast("long").alias("n_controls_used"),
                      F.lit(float(caliper)).alias("caliper"))


def program_matching_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardised differences of covariates before and after matching (side table of the matching job)."""
    p = propensity_frame(spark, data_dir)
    sd = p.agg(F.stddev_samp("logit_e")).first()[0]
    pairs = nearest_match(p, "person_id", "treat", "logit_e", 0.2 * sd)
    controls = pairs.groupBy(F.col("match_id").alias("person_id")).agg(F.count(F.lit(1)).alias("w"))
    matched = p.where("treat = 1").join(pairs.select("person_id"), "person_id", "left_semi") \
        .withColumn("w", F.lit(1)).unionByName(
        p.where("treat = 0").join(controls, "person_id").select(*p.columns, "w"))
    before = _balance(p.withColumn("w", F.lit(1.0)), "before", weighted=False)
    after = _balance(matched.withColumn("w", F.col("w").cast("double")), "after_matching", weighted=True)
    return before.unionByName(after)


def _balance(df: DataFrame, sample: str, weighted: bool) -> DataFrame:
    aggs = []
    for arm in (1, 0):
        w = F.when(F.col("treat") == arm, F.col("w")).otherwise(F.lit(0.0))
        aggs.append(F.sum(w).alias(f"sw{arm}"))
        aggs.append(F.sum(F.when(F.col("treat") == arm, 1).otherwise(0)).alias(f"n{arm}"))
        for c in COVARIATES:
            x = F.col(c).cast("double")
            aggs.append(F.sum(w * x).alias(f"s{arm}_{c}"))
            aggs.append(F.sum(w * x * x).alias(f"q{arm}_{c}"))
    r = df.agg(*aggs).first()
    out = []
    for c in COVARIATES:
        means, vars_ = {}, {}
        for arm in (1, 0):
            sw, n = r[f"sw{arm}"], r[f"n{arm}"]
            m = r[f"s{arm}_{c}"] / sw
            ss = r[f"q{arm}_{c}"] - sw * m * m
            v = ss / sw if weighted else ss / (n - 1)
            means[arm], vars_[arm] = m, max(v, 0.0)
        den = math.sqrt((vars_[1] + vars_[0]) / 2)
        out.append((c, sample, means[1], means[0], (means[1] - means[0]) / den if den > 0 else 0.0))
    return df.sparkSession.createDataFrame(
        out, "covariate string, sample string, mean_treated double, mean_control double, std_diff double")


def program_covariate_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardised mean differences, raw and under inverse-propensity (ATE) weights."""
    p = propensity_frame(spark, data_dir)
    raw = _balance(p.withColumn("w", F.lit(1.0)), "raw", weighted=False)
    ipw = _balance(p.withColumn("w", F.when(F.col("treat") == 1, 1 / F.col("e")).otherwise(1 / (1 - F.col("e")))),
                   "ate_weighted", weighted=True)
    return raw.unionByName(ipw)


WEIGHT_SCHEMES = {
    "ate": (lambda e: 1 / e, lambda e: 1 / (1 - e)),
    "att": (lambda e: F.lit(1.0), lambda e: e / (1 - e)),
    "ato": (lambda e: 1 - e, lambda e: e),
}


def program_weighting_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hajek (normalised) inverse-propensity effects under ATE, ATT and overlap weights."""
    p = propensity_frame(spark, data_dir).where(F.col("re78").isNotNull())
    e, t, y = F.col("e"), F.col("treat") == 1, F.col("re78")
    aggs = [F.count(F.lit(1)).alias("n")]
    for name, (wt, wc) in WEIGHT_SCHEMES.items():
        aggs += [F.sum(F.when(t, wt(e))).alias(f"{name}_sw1"), F.sum(F.when(t, wt(e) * y)).alias(f"{name}_sy1"),
                 F.sum(F.when(~t, wc(e))).alias(f"{name}_sw0"), F.sum(F.when(~t, wc(e) * y)).alias(f"{name}_sy0")]
    r = p.agg(*aggs).first()
    out = []
    for name in WEIGHT_SCHEMES:
        sw1, sw0 = r[f"{name}_sw1"], r[f"{name}_sw0"]
        est = r[f"{name}_sy1"] / sw1 - r[f"{name}_sy0"] / sw0
        out.append((name, float(est), float(sw1), float(sw0), int(r["n"])))
    return spark.createDataFrame(out, "scheme string, estimate double, sum_w_treated double, "
                                      "sum_w_control double, n_used bigint")


def program_stratified_effect(spark: SparkSession, data_dir: str,
                              probs=(0.0, 0.2, 0.4, 0.6, 0.8, 1.0)) -> DataFrame:
    """Subclassification on the propensity score with regression adjustment inside each block."""
    p = propensity_frame(spark, data_dir).where(F.col("re78").isNotNull())
    edges_rows = exact_quantiles(p, [], "e", list(probs)).orderBy("p").collect()
    edges = []
    for r in edges_rows:
        if not edges or r["q"] > edges[-1]:
            edges.append(float(r["q"]))
    block = F.lit(1)
    for b in range(len(edges) - 1, 1, -1):
        block = F.when(F.col("e") > F.lit(edges[b - 1]), F.lit(b)).otherwise(block) if b == len(edges) - 1 else \
            F.when((F.col("e") > F.lit(edges[b - 1])) & (F.col("e") <= F.lit(edges[b])), F.lit(b)).otherwise(block)
    d = p.withColumn("block", block).withColumn("intercept", F.lit(1.0)) \
        .withColumn("t", F.col("treat").cast("double"))
    x = ["intercept", "t"] + COVARIATES
    counts = {r["block"]: (r["n"], r["nt"]) for r in
              d.groupBy("block").agg(F.count(F.lit(1)).alias("n"), F.sum("treat").alias("nt")).collect()}
    models = L.fit_linear(d, "re78", x, ["block"])
    kept = {b: m for (b,), m in models.items() if 0 < counts[b][1] < counts[b][0]}
    n_kept = sum(counts[b][0] for b in kept)
    rows = []
    tot_eff, tot_var = 0.0, 0.0
    for b in sorted(kept):
        m = kept[b]
        eff = float(m.beta[1])
        var = float(m.classical_vcov()[1, 1])
        w = counts[b][0] / n_kept
        tot_eff += w * eff
        tot_var += w * w * var
        rows.append((int(b), edges[b - 1], edges[b], int(counts[b][0]), int(counts[b][1]), eff, var, w))
    rows.insert(0, (0, edges[0], edges[-1], int(n_kept), int(sum(counts[b][1] for b in kept)),
                    tot_eff, tot_var, 1.0))
    return spark.createDataFrame(rows, "block int, lower double, upper double, n bigint, n_treated bigint, "
                                       "effect double, variance double, weight double")


def program_adaptive_strata(spark: SparkSession, data_dir: str, t_max: float = 1.96,
                            min_arm: int = 3) -> DataFrame:
    """Split blocks at the median logit while the logit is unbalanced between arms.

    Blocks are labelled by their path in the split tree ("" for the root,
    then "0"/"1" per split), so each level is a fixed number of grouped
    passes keyed by block and no per-block state lives on the driver.  The
    row table is checkpointed every few levels to keep the lineage short.
    """
    from estimark.session import checkpoint_dir
    checkpoint_dir(spark)
    rows = propensity_frame(spark, data_dir).select("person_id", "treat", "logit_e") \
        .withColumn("path", F.lit("")).withColumn("done", F.lit(False)).checkpoint()
    finals = []
    for level in range(64):
        active = rows.where(~F.col("done"))
        med = exact_quantiles(active, ["path"], "logit_e", [0.5]).select("path", F.col("q").alias("med"))
        left = F.col("logit_e") <= F.col("med")
        s = active.join(med, "path").groupBy("path").agg(
            F.count(F.lit(1)).alias("n"), F.sum("treat").alias("nt"),
            F.avg(F.when(F.col("treat") == 1, F.col("logit_e"))).alias("m1"),
            F.var_samp(F.when(F.col("treat") == 1, F.col("logit_e"))).alias("v1"),
            F.avg(F.when(F.col("treat") == 0, F.col("logit_e"))).alias("m0"),
            F.var_samp(F.when(F.col("treat") == 0, F.col("logit_e"))).alias("v0"),
            F.sum(F.when(left & (F.col("treat") == 1), 1).otherwise(0)).alias("lt"),
            F.sum(F.when(left & (F.col("treat") == 0), 1).otherwise(0)).alias("lc"),
            F.first("med").alias("med"))
        s = s.withColumn("nc", F.col("n") - F.col("nt")).withColumn(
            "t_stat", F.try_divide(F.col("m1") - F.col("m0"),
                                   F.sqrt(F.col("v1") / F.col("nt") + F.col("v0") / F.col("nc"))))
        split = (F.abs(F.col("t_stat")) > t_max) & (F.col("lt") >= min_arm) & (F.col("lc") >= min_arm) & \
                (F.col("nt") - F.col("lt") >= min_arm) & (F.col("nc") - F.col("lc") >= min_arm)
        s = s.withColumn("split", F.coalesce(split, F.lit(False))).select("path", "t_stat", "split", "med") \
            .checkpoint()
        finals.append(s.where(~F.col("split")).select("path", "t_stat"))
        n_split = s.where("split").count()
        upd = rows.join(s, "path", "left")
        goes_left = F.col("logit_e") <= F.col("med")
        rows = upd.select(
            "person_id", "treat", "logit_e",
            F.when(F.col("split"), F.concat(F.col("path"), F.when(goes_left, F.lit("0")).otherwise(F.lit("1"))))
             .otherwise(F.col("path")).alias("path"),
            (F.col("done") | ~F.coalesce(F.col("split"), F.lit(True))).alias("done"))
        rows = rows.checkpoint()
        if n_split == 0:
            break
    done = finals[0]
    for f in finals[1:]:
        done = done.unionByName(f)
    summary = rows.groupBy("path").agg(F.min("logit_e").alias("lower"), F.max("logit_e").alias("upper"),
                                       F.count(F.lit(1)).alias("n"), F.sum("treat").alias("n_treated"))
    summary = summary.join(done, "path")
    from pyspark.sql import Window
    w = Window.orderBy("lower", "path")
    return summary.select(F.row_number().over(w).cast("int").alias("block"), "lower", "upper",
                          F.col("n").cast("long").alias("n"), F.col("n_treated").cast("long").alias("n_treated"),
                          "t_stat")


QUANTILE_TAUS = tuple(round(0.1 * i, 1) for i in range(1, 10))


def program_quantile_effects(spark: SparkSession, data_dir: str, taus=QUANTILE_TAUS) -> DataFrame:
    """Differences of inverse-propensity-weighted arm quantiles of earnings."""
    p = propensity_frame(spark, data_dir).where(F.col("re78").isNotNull())
    w = F.when(F.col("treat") == 1, 1 / F.col("e")).otherwise(1 / (1 - F.col("e")))
    vals = p.groupBy("treat", "re78").agg(F.sum(w).alias("w"))
    tot = vals.groupBy("treat").agg(F.sum("w").alias("tw"))
    cum = prefix_sums(vals, ["treat"], "re78", ["w"]).join(tot, "treat") \
        .withColumn("cw", (F.col("before_w") + F.col("w")) / F.col("tw"))
    q = cum.withColumn("tau", F.explode(F.array(*[F.lit(float(t)) for t in taus]))) \
        .where(F.col("cw") >= F.col("tau") - 1e-12) \
        .groupBy("treat", "tau").agg(F.min("re78").alias("q"))
    t1 = q.where("treat = 1").select("tau", F.col("q").alias("q_treated"))
    t0 = q.where("treat = 0").select("tau", F.col("q").alias("q_control"))
    return t1.join(t0, "tau").select("tau", "q_treated", "q_control",
                                     (F.col("q_treated") - F.col("q_control")).alias("effect"))


def program_aipw_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Augmented inverse-propensity (doubly robust) average effect with arm-wise linear outcome models."""
    p = propensity_frame(spark, data_dir).where(F.col("re78").isNotNull()).withColumn("intercept", F.lit(1.0))
    x = ["intercept"] + COVARIATES
    models = L.fit_linear(p, "re78", x, ["treat"])
    m1 = sum((F.lit(float(b)) * F.col(c) for b, c in zip(models[(1,)].beta, x)), F.lit(0.0))
    m0 = sum((F.lit(float(b)) * F.col(c) for b, c in zip(models[(0,)].beta, x)), F.lit(0.0))
    t, y, e = F.col("treat"), F.col("re78"), F.col("e")
    psi = m1 - m0 + t * (y - m1) / e - (1 - t) * (y - m0) / (1 - e)
    return p.select(psi.alias("psi")).agg(
        F.avg("psi").alias("ate"), (F.stddev_samp("psi") / F.sqrt(F.count("psi"))).alias("std_error"),
        F.count("psi").cast("long").alias("n"))


def program_tmle_effect(spark: SparkSession, data_dir: str, bound: float = 1e-3) -> DataFrame:
    """Targeted maximum-likelihood estimate of the average effect, with influence-curve error.

    Outcome scaled to [0, 1]; initial outcome model is least squares on
    treatment and covariates, bounded away from 0 and 1; the fluctuation is a
    one-parameter logistic fit on the clever covariate with the initial logit
    as offset.
    """
    p = propensity_frame(spark, data_dir).where(F.col("re78").isNotNull()).withColumn("intercept", F.lit(1.0)) \
        .withColumn("t", F.col("treat").cast("double"))
    lo, hi = p.agg(F.min("re78"), F.max("re78")).first()
    rng = (hi - lo) or 1.0
    p = p.withColumn("ys", (F.col("re78") - lo) / rng)
    x = ["intercept", "t"] + COVARIATES
    q = L.fit_linear(p, "ys", x)[()]
    b = [float(v) for v in q.beta]
    base = sum((F.lit(bb) * F.col(c) for bb, c in zip(b[2:], COVARIATES)), F.lit(b[0]))

    def clip(c):
        return F.least(F.greatest(c, F.lit(bound)), F.lit(1 - bound))

    def logit(c):
        return F.log(c / (1 - c))
    e = F.least(F.greatest(F.col("e"), F.lit(bound)), F.lit(1 - bound))
    p = p.withColumn("q1", clip(base + F.lit(b[1]))).withColumn("q0", clip(base)) \
        .withColumn("qa", F.when(F.col("treat") == 1, F.col("q1")).otherwise(F.col("q0"))) \
        .withColumn("h1", 1 / e).withColumn("h0", -1 / (1 - e)) \
        .withColumn("ha", F.when(F.col("treat") == 1, F.col("h1")).otherwise(F.col("h0"))) \
        .withColumn("off", logit(F.col("qa")))
    # fluctuation: logistic quasi-likelihood of ys on ha with offset, no intercept (Newton on one parameter)
    eps = 0.0
    for _ in range(50):
        r = p.select((F.col("off") + F.lit(eps) * F.col("ha")).alias("eta"), "ha", "ys") \
            .select(F.sum((F.col("ys") - 1 / (1 + F.exp(-F.col("eta")))) * F.col("ha")).alias("g"),
                    F.sum(F.col("ha") * F.col("ha") / (1 + F.exp(-F.col("eta"))) *
                          (1 - 1 / (1 + F.exp(-F.col("eta"))))).alias("h")).first()
        step = r["g"] / r["h"] if r["h"] else 0.0
        eps += step
        if abs(step) < 1e-10:
            break
    else:
        raise ValueError("the targeting step did not settle")
    q1s = sigmoid(logit(F.col("q1")) + F.lit(eps) * F.col("h1"))
    q0s = sigmoid(logit(F.col("q0")) + F.lit(eps) * F.col("h0"))
    qas = F.when(F.col("treat") == 1, q1s).otherwise(q0s)
    p = p.withColumn("d", q1s - q0s).withColumn("ic_part", F.col("ha") * (F.col("ys") - qas))
    s = p.agg(F.avg("d").alias("psi"), F.count(F.lit(1)).alias("n")).first()
    psi = s["psi"]
    se = p.select((F.col("ic_part") + F.col("d") - F.lit(psi)).alias("ic")).agg(
        (F.stddev_samp("ic") / F.sqrt(F.count("ic"))).alias("se")).first()["se"]
    ate, se_ = psi * rng, se * rng
    return spark.createDataFrame(
        [(float(ate), float(se_), float(ate - 1.959963984540054 * se_), float(ate + 1.959963984540054 * se_),
          int(s["n"]), float(eps))],
        "ate double, std_error double, ci_low double, ci_high double, n bigint, epsilon double")


# Reference SQL (DuckDB dialect) for the validated persons.
CLEAN_PERSONS_SQL = """
WITH n AS (
  SELECT DISTINCT person_id, treat, age, educ, black, hispan, married, nodegree,
         CASE WHEN isnan(re74) OR re74 > 1.7e308 THEN NULL ELSE re74 END AS re74,
         CASE WHEN isnan(re75) OR re75 > 1.7e308 THEN NULL ELSE re75 END AS re75,
         CASE WHEN isnan(re78) OR re78 > 1.7e308 THEN NULL ELSE re78 END AS re78,
         lower(trim(site)) AS site
  FROM trial_units),
g AS (
  SELECT * FROM n
  WHERE treat IN (0, 1) AND black IN (0, 1) AND hispan IN (0, 1) AND married IN (0, 1) AND nodegree IN (0, 1)
    AND educ BETWEEN 0 AND 25 AND (age IS NULL OR age BETWEEN 0 AND 120)
    AND coalesce(re74, 0) >= 0 AND coalesce(re75, 0) >= 0 AND coalesce(re78, 0) >= 0),
k AS (SELECT person_id FROM g GROUP BY person_id HAVING count(*) = 1)
SELECT g.* FROM g JOIN k USING (person_id)
"""
