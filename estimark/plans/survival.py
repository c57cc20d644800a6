"""Subscription survival: Kaplan-Meier, Cox regression, concordance and score evaluation.

Every curve is built from counts per distinct time (or score) value and
running sums over those values (:func:`estimark.operators.scan.prefix_sums`),
so no task ever orders a whole arm.  The Cox fit is Newton-Raphson where each
step aggregates per-time risk-set sums, accumulates them in reverse time order
and reduces them to a k-vector and k x k matrix.
"""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estimark.functions import dist
from estimark.operators.matching import score_buckets
from estimark.operators.scan import exact_quantiles, prefix_sums
from estimark.sources.tables import read_table


def accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "churn_accounts").where(F.col("tenure_days") >= 0)


def churn_kaplan_meier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kaplan-Meier retention per offer arm, with the two naive curves that ignore censoring."""
    a = accounts(spark, data_dir)
    per_t = a.groupBy("arm", F.col("tenure_days").alias("t")).agg(
        F.count(F.lit(1)).alias("n_all"), F.sum(F.col("churned").cast("int")).alias("n_ev"))
    tot = per_t.groupBy("arm").agg(F.sum("n_all").alias("N"), F.sum("n_ev").alias("E"))
    ps = prefix_sums(per_t.join(tot, "arm"), ["arm"], "t", ["n_all", "n_ev"])
    ps = ps.withColumn("n_at_risk", F.col("N") - F.col("before_n_all")) \
        .withColumn("__f", F.when(F.col("n_ev") > 0, 1 - F.col("n_ev") / F.col("n_at_risk")).otherwise(1.0)) \
        .withColumn("__log", F.when(F.col("__f") > 0, F.log(F.col("__f"))).otherwise(0.0)) \
        .withColumn("__zero", F.when(F.col("__f") <= 0, 1).otherwise(0))
    cum = prefix_sums(ps.select("arm", "t", "n_ev", "N", "E", "n_at_risk", "before_n_ev", "__log", "__zero"),
                      ["arm"], "t", ["__log", "__zero"])
    surv = F.when(F.col("before___zero") + F.col("__zero") > 0, 0.0) \
        .otherwise(F.exp(F.col("before___log") + F.col("__log")))
    churned_le = F.col("before_n_ev") + F.col("n_ev")
    return cum.where(F.col("n_ev") > 0).select(
        F.col("arm").cast("int").alias("arm"), F.col("t").cast("double").alias("t"),
        F.col("n_at_risk").cast("long").alias("n_at_risk"), F.col("n_ev").cast("long").alias("n_events"),
        surv.alias("survival"), (1 - churned_le / F.col("N")).alias("naive_all"),
        ((F.col("E") - churned_le) / F.col("E")).alias("naive_events_only"))


COX_TERMS = ["arm", "score", "plan_plus", "plan_pro"]


def cox_design(spark: SparkSession, data_dir: str) -> DataFrame:
    return cox_rows(accounts(spark, data_dir))


def cox_rows(known: DataFrame, *more: str) -> DataFrame:
    """Times, churns and covariates of accounts with known plan and score, with the columns ``more``."""
    a = known.where(F.col("plan").isNotNull() & F.col("score").isNotNull())
    return a.select("account_id", F.col("tenure_days").alias("t"), F.col("churned").cast("int").alias("ev"),
                    F.col("arm").cast("double").alias("arm"), F.col("score").cast("double").alias("score"),
                    (F.col("plan") == "plus").cast("double").alias("plan_plus"),
                    (F.col("plan") == "pro").cast("double").alias("plan_pro"), *more)


def _risk_sets(d: DataFrame, beta: np.ndarray, terms: list[str]) -> DataFrame:
    """Per distinct time: events, event covariate sums and reverse-cumulative risk-set sums."""
    k = len(terms)
    xb = sum((F.lit(float(b)) * F.col(c) for b, c in zip(beta, terms)), F.lit(0.0))
    r = d.withColumn("__r", F.exp(xb))
    aggs = [F.sum("ev").alias("d"), F.sum("__r").alias("a0")]
    aggs += [F.sum(F.col("__r") * F.col(c)).alias(f"a1_{i}") for i, c in enumerate(terms)]
    aggs += [F.sum(F.col("__r") * F.col(terms[i]) * F.col(terms[j])).alias(f"a2_{i}_{j}")
             for i in range(k) for j in range(i, k)]
    aggs += [F.sum(F.col("ev") * F.col(c)).alias(f"e_{i}") for i, c in enumerate(terms)]
    per_t = r.groupBy("t").agg(*aggs)
    cols = ["a0"] + [f"a1_{i}" for i in range(k)] + [f"a2_{i}_{j}" for i in range(k) for j in range(i, k)]
    ps = prefix_sums(per_t, [], "t", cols, descending=True)
    return ps.select("t", "d", *[f"e_{i}" for i in range(k)],
                     *[(F.col(c) + F.col(f"before_{c}")).alias(f"S_{c}") for c in cols])


def fit_cox(d: DataFrame, terms: list[str], max_iter: int = 30):
    k = len(terms)
    beta = np.zeros(k)
    d = d.cache()
    ll_old = -math.inf
    for _ in range(max_iter):
        rs = _risk_sets(d, beta, terms).where(F.col("d") > 0)
        s0 = F.col("S_a0")
        aggs = [F.sum(sum((F.lit(float(b)) * F.col(f"e_{i}") for i, b in enumerate(beta)), F.lit(0.0))
                      - F.col("d") * F.log(s0)).alias("ll")]
        aggs += [F.sum(F.col(f"e_{i}") - F.col("d") * F.col(f"S_a1_{i}") / s0).alias(f"g{i}") for i in range(k)]
        for i in range(k):
            for j in range(i, k):
                aggs.append(F.sum(F.col("d") * (F.col(f"S_a2_{i}_{j}") / s0 -
                                                F.col(f"S_a1_{i}") * F.col(f"S_a1_{j}") / (s0 * s0))).alias(f"h{i}_{j}"))
        r = rs.agg(*aggs).first()
        grad = np.array([r[f"g{i}"] for i in range(k)])
        hess = np.zeros((k, k))
        for i in range(k):
            for j in range(i, k):
                hess[i, j] = hess[j, i] = r[f"h{i}_{j}"]
        step = np.linalg.solve(hess, grad)
        if abs(r["ll"] - ll_old) < 1e-10 * (1 + abs(r["ll"])) and np.max(np.abs(step)) < 1e-8:
            break
        ll_old = r["ll"]
        beta = beta + step
    else:
        raise ArithmeticError(f"the Cox fit did not settle in {max_iter} steps")
    return beta, np.linalg.inv(hess), d


def churn_cox_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cox proportional hazards with Breslow ties: log hazard ratios and Wald inference."""
    d = cox_design(spark, data_dir)
    beta, vcov, d = fit_cox(d, COX_TERMS)
    cnt = d.agg(F.count(F.lit(1)).alias("n"), F.sum("ev").alias("e")).first()
    rows = []
    for i, t in enumerate(COX_TERMS):
        se = float(math.sqrt(vcov[i, i]))
        z = float(beta[i]) / se
        rows.append((t, float(beta[i]), se, math.exp(beta[i]), z, 2 * dist.norm_sf(abs(z)), int(cnt["n"]),
                     int(cnt["e"])))
    d.unpersist()
    return spark.createDataFrame(rows, "term string, estimate double, std_error double, hazard_ratio double, "
                                       "z_stat double, p_value double, n bigint, n_events bigint")


SURVIVAL_TIMES = (30.0, 90.0, 180.0, 365.0, 730.0)


def churn_cox_survival(spark: SparkSession, data_dir: str, times=SURVIVAL_TIMES, score: float = 50.0) -> DataFrame:
    """Predicted retention at fixed days for every plan and arm at a given engagement score."""
    d = cox_design(spark, data_dir)
    beta, _, d = fit_cox(d, COX_TERMS)
    rs = _risk_sets(d, beta, COX_TERMS).where(F.col("d") > 0).withColumn("__h", F.col("d") / F.col("S_a0"))
    r = rs.agg(*[F.sum(F.when(F.col("t") <= t, F.col("__h")).otherwise(0.0)).alias(f"h{i}")
                 for i, t in enumerate(times)]).first()
    h0 = {t: float(r[f"h{i}"] or 0.0) for i, t in enumerate(times)}
    d.unpersist()
    rows = []
    for plan in ("basic", "plus", "pro"):
        for arm in (0, 1):
            x = np.array([arm, score, 1.0 if plan == "plus" else 0.0, 1.0 if plan == "pro" else 0.0])
            risk = math.exp(float(x @ beta))
            for t in times:
                rows.append((plan, arm, float(t), math.exp(-h0[t] * risk)))
    return spark.createDataFrame(rows, "plan string, arm int, t double, survival double")


def baseline_hazard(d: DataFrame, beta: np.ndarray, times: DataFrame) -> DataFrame:
    """(t, hazard): cumulative baseline hazard up to each time of ``times``; it stays constant after the last churn."""
    jumps = _risk_sets(d, beta, COX_TERMS).where(F.col("d") > 0).select("t", (F.col("d") / F.col("S_a0")).alias("h"))
    steps = jumps.union(times.select(F.col("t").cast("double"), F.lit(0.0))).groupBy("t").agg(F.sum("h").alias("h"))
    return prefix_sums(steps, [], "t", ["h"]).select("t", (F.col("before_h") + F.col("h")).alias("hazard"))


def churn_quarter_forecast(spark: SparkSession, data_dir: str, known_on: str = "2024-09-30", days: int = 92) -> DataFrame:
    """How likely each account active on ``known_on`` was to leave within ``days``, and whether it did.

    Model and baseline are fitted on what was known that day: tenures end there and later churns count as active.
    Accounts whose later fate isn't known for the whole time are left out.
    """
    a = accounts(spark, data_dir).withColumn("age_then", F.datediff(F.lit(known_on).cast("date"), "signup_date").cast("double")) \
        .where("age_then >= 0")
    then = a.withColumn("churned", F.col("churned") & (F.col("tenure_days") <= F.col("age_then"))).withColumn(
        "tenure_days", F.least("tenure_days", "age_then"))
    beta, _, fitted = fit_cox(cox_rows(then), COX_TERMS)
    active = cox_rows(a, "age_then").where((F.col("t") > F.col("age_then")) & (
        (F.col("ev") == 1) | (F.col("t") >= F.col("age_then") + days))).withColumn("until", F.col("age_then") + days)
    times = active.select(F.explode(F.array("age_then", "until")).alias("t")).distinct()
    hazard = baseline_hazard(fitted, beta, times).cache()
    risk = F.exp(sum((F.lit(float(b)) * F.col(c) for b, c in zip(beta, COX_TERMS)), F.lit(0.0)))
    return active.join(hazard.toDF("age_then", "from_hazard"), "age_then").join(hazard.toDF("until", "to_hazard"), "until").select(
        "account_id", (1 - F.exp((F.col("from_hazard") - F.col("to_hazard")) * risk)).alias("p_leave"),
        ((F.col("ev") == 1) & (F.col("t") <= F.col("until"))).alias("left_by_year_end"))


def leavers_by_tenth(forecast: DataFrame) -> DataFrame:
    """Expected and actual leavers per tenth of the accounts, from the least to the most likely to leave."""
    cuts = [r["q"] for r in exact_quantiles(forecast, [], "p_leave", [i / 10 for i in range(1, 10)]).orderBy("p").collect()]
    tenth = sum(((F.col("p_leave") > c).cast("int") for c in cuts), F.lit(1))
    return forecast.groupBy(tenth.alias("tenth")).agg(F.count("*").alias("n"), F.sum("p_leave").alias("expected"),
                                                      F.count_if("left_by_year_end").alias("actual"))


def run_churn_quarter_forecast(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Write the forecasts, and expected beside actual leavers per tenth of the accounts."""
    churn_quarter_forecast(spark, data_dir).write.mode("overwrite").parquet(os.path.join(out_dir, "forecasts"))
    forecasts = spark.read.parquet(os.path.join(out_dir, "forecasts"))
    leavers_by_tenth(forecasts).write.mode("overwrite").parquet(os.path.join(out_dir, "tenths"))
    return {"forecasts": forecasts.count()}


def churn_concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harrell's concordance between low engagement and earlier churn, over all comparable pairs.

    Rows collapse to cells of (risk, tenure) with counts.  Cells are split into
    risk buckets; each bucket sweeps its cells in risk order with a Fenwick
    tree over tenure ranks, starting from the tenure histogram of all lower
    buckets (a small table).  The count is exact, and each task holds one
    bucket plus one histogram over distinct tenures.
    """
    a = accounts(spark, data_dir).where(F.col("score").isNotNull())
    cells = a.groupBy((100 - F.col("score")).alias("risk"), F.col("tenure_days").alias("t")).agg(
        F.count(F.lit(1)).alias("c"), F.sum(F.col("churned").cast("long")).alias("e"))
    tenures = np.array(sorted(r["t"] for r in cells.select("t").distinct().collect()), dtype="float64")
    nt = len(tenures)
    b = score_buckets(cells, "risk", rows_per_bucket=50_000)
    b = b.withColumn("__bucket", F.col("__bucket").cast("int"))
    hist = b.groupBy("__bucket", "t").agg(F.sum("c").alias("c")).collect()
    nb = max((r["__bucket"] for r in hist), default=0) + 1
    h = np.zeros((nb, nt))
    for r in hist:
        h[r["__bucket"], np.searchsorted(tenures, r["t"])] += r["c"]
    below = np.cumsum(h, axis=0) - h
    total_hist = h.sum(axis=0)
    suffix_all = total_hist[::-1].cumsum()[::-1]
    spark_b = spark.sparkContext.broadcast((tenures, below))

    def sweep(key, pdf):
        ten, low = spark_b.value
        bk = int(key[0])
        tree = np.zeros(len(ten) + 1)

        def add(i, v):
            i += 1
            while i <= len(ten):
                tree[i] += v
                i += i & -i

        def prefix(i):
            s, i = 0.0, i + 1
            while i > 0:
                s += tree[i]
                i -= i & -i
            return s
        base = low[bk]
        base_suffix = base[::-1].cumsum()[::-1]
        conc = ties = 0.0
        pdf = pdf.sort_values("risk")
        for _, grp in pdf.groupby("risk", sort=True):
            idx = np.searchsorted(ten, grp["t"].to_numpy(dtype="float64"))
            c = grp["c"].to_numpy(dtype="float64")
            e = grp["e"].to_numpy(dtype="float64")
            # rows of this same risk value, by tenure, for ties
            same = np.zeros(len(ten))
            np.add.at(same, idx, c)
            same_suffix = same[::-1].cumsum()[::-1]
            total_local = prefix(len(ten) - 1)
            for i, ev in zip(idx, e):
                if ev <= 0:
                    continue
                above_base = base_suffix[i + 1] if i + 1 < len(ten) else 0.0
                above_local = total_local - prefix(i)
                conc += ev * (above_base + above_local)
                ties += ev * (same_suffix[i + 1] if i + 1 < len(ten) else 0.0)
            for i, cc in zip(idx, c):
                add(i, cc)
        return pd.DataFrame({"conc": [conc], "ties": [ties]})

    parts = b.groupBy("__bucket").applyInPandas(sweep, "conc double, ties double") \
        .agg(F.sum("conc").alias("conc"), F.sum("ties").alias("ties")).first()
    ev_t = cells.groupBy("t").agg(F.sum("e").alias("e")).collect()
    comparable = 0.0
    for r in ev_t:
        i = np.searchsorted(tenures, r["t"])
        comparable += r["e"] * (suffix_all[i + 1] if i + 1 < nt else 0.0)
    spark_b.unpersist()
    conc, ties = float(parts["conc"] or 0.0), float(parts["ties"] or 0.0)
    comparable = float(comparable)
    c_index = (conc + ties / 2) / comparable if comparable else None
    return spark.createDataFrame([(c_index, int(comparable), int(conc), int(ties))],
                                 "c_index double, n_comparable bigint, n_concordant bigint, n_risk_ties bigint")


def churn_classification_report(spark: SparkSession, data_dir: str, cutoff: float = 40.0) -> DataFrame:
    """Confusion counts and per-class metrics of the rule 'churn when score is below the cut-off'."""
    a = accounts(spark, data_dir).where(F.col("score").isNotNull()).select(
        F.col("churned").cast("int").alias("y"), (F.col("score") < cutoff).cast("int").alias("p"))
    c = a.agg(*[F.sum(F.when((F.col("y") == i) & (F.col("p") == j), 1).otherwise(0)).alias(f"c{i}{j}")
                for i in (0, 1) for j in (0, 1)]).first()
    n = sum(c[f"c{i}{j}"] for i in (0, 1) for j in (0, 1))
    acc = (c["c00"] + c["c11"]) / n if n else None
    tpr = c["c11"] / (c["c11"] + c["c10"]) if c["c11"] + c["c10"] else None
    tnr = c["c00"] / (c["c00"] + c["c01"]) if c["c00"] + c["c01"] else None
    g = math.sqrt(tpr * tnr) if tpr is not None and tnr is not None else None
    iba = (1 + 0.1 * (tpr - tnr)) * g * g if g is not None else None
    rows = []
    for cls in (0, 1):
        o = 1 - cls
        tp, fp, fn = c[f"c{cls}{cls}"], c[f"c{o}{cls}"], c[f"c{cls}{o}"]
        prec = tp / (tp + fp) if tp + fp else None
        rec = tp / (tp + fn) if tp + fn else None
        f1 = 2 * prec * rec / (prec + rec) if prec is not None and rec is not None and prec + rec > 0 else None
        rows.append((cls, tp, fp, fn, tp + fn, prec, rec, f1, acc, g, iba))
    return spark.createDataFrame(rows, "class int, tp bigint, fp bigint, fn bigint, support bigint, precision double, "
                                       "recall double, f1 double, accuracy double, g_mean double, iba double")


def _curve(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int, int]:
    a = accounts(spark, data_dir).where(F.col("score").isNotNull()).select(
        F.col("churned").cast("int").alias("y"), (100 - F.col("score")).alias("risk"))
    per = a.groupBy("risk").agg(F.sum("y").alias("pos"), F.sum(1 - F.col("y")).alias("neg"))
    tot = per.agg(F.sum("pos"), F.sum("neg")).first()
    npos, nneg = int(tot[0] or 0), int(tot[1] or 0)
    ps = prefix_sums(per, [], "risk", ["pos", "neg"], descending=True)
    cur = ps.select(F.col("risk").alias("threshold"), (F.col("before_pos") + F.col("pos")).alias("tp"),
                    (F.col("before_neg") + F.col("neg")).alias("fp"),
                    F.col("before_pos").alias("tp_prev"), F.col("before_neg").alias("fp_prev"))
    return cur, npos, nneg


def churn_score_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC and precision-recall points at every distinct risk threshold."""
    cur, npos, nneg = _curve(spark, data_dir)
    return cur.select("threshold", F.col("tp").cast("long").alias("tp"), F.col("fp").cast("long").alias("fp"),
                      F.try_divide(F.col("tp"), F.lit(float(npos))).alias("tpr"),
                      F.try_divide(F.col("fp"), F.lit(float(nneg))).alias("fpr"),
                      F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fp")).cast("double"))
                      .alias("precision"),
                      F.try_divide(F.col("tp"), F.lit(float(npos))).alias("recall"))


def churn_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC area, Gini, average precision, trapezoid PR area and log loss of the risk score."""
    cur, npos, nneg = _curve(spark, data_dir)
    tpr, fpr = F.col("tp") / npos, F.col("fp") / nneg
    tpr0, fpr0 = F.col("tp_prev") / npos, F.col("fp_prev") / nneg
    prec = F.col("tp") / (F.col("tp") + F.col("fp"))
    prec0 = F.when(F.col("tp_prev") + F.col("fp_prev") > 0,
                   F.col("tp_prev") / (F.col("tp_prev") + F.col("fp_prev"))).otherwise(1.0)
    s = cur.agg(F.sum((fpr - fpr0) * (tpr + tpr0) / 2).alias("auc"),
                F.sum((tpr - tpr0) * prec).alias("ap"),
                F.sum((tpr - tpr0) * (prec + prec0) / 2).alias("prt")).first()
    a = accounts(spark, data_dir).where(F.col("score").isNotNull())
    p = F.least(F.greatest((100 - F.col("score")) / 100, F.lit(1e-15)), F.lit(1 - 1e-15))
    y = F.col("churned").cast("double")
    ll = a.agg(F.avg(-(y * F.log(p) + (1 - y) * F.log(1 - p)))).first()[0]
    return spark.createDataFrame([(s["auc"], 2 * s["auc"] - 1, s["ap"], s["prt"], ll, npos, nneg)],
                                 "auc double, gini double, average_precision double, pr_auc_trapezoid double, "
                                 "log_loss double, n_pos bigint, n_neg bigint")


def churn_batch_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score accounts with the supplied logistic churn model and pick the class."""
    a = read_table(spark, data_dir, "churn_accounts").where(F.col("score").isNotNull() & F.col("plan").isNotNull())
    z = (F.lit(-1.0) + 0.02 * (50 - F.col("score")) - 0.5 * F.col("arm")
         + 0.3 * (F.col("plan") == "basic").cast("double") + 0.01 * (F.col("age") - 45))
    p = 1 / (1 + F.exp(-z))
    return a.select("account_id", p.alias("p_churn")).withColumn(
        "predicted", (F.col("p_churn") >= 0.5).cast("int"))


# Reference SQL (DuckDB dialect) for the classification report of the low-engagement rule.
CLASSIFICATION_REPORT_SQL = """
WITH a AS (SELECT CAST(churned AS INTEGER) AS y, CAST(score < 40 AS INTEGER) AS p
           FROM churn_accounts WHERE tenure_days >= 0 AND score IS NOT NULL),
c AS (SELECT sum(CASE WHEN y = 1 AND p = 1 THEN 1 ELSE 0 END) AS c11, sum(CASE WHEN y = 0 AND p = 1 THEN 1 ELSE 0 END) AS c01,
             sum(CASE WHEN y = 1 AND p = 0 THEN 1 ELSE 0 END) AS c10, sum(CASE WHEN y = 0 AND p = 0 THEN 1 ELSE 0 END) AS c00
      FROM a),
k AS (SELECT *, c11::DOUBLE / (c11 + c10) AS tpr, c00::DOUBLE / (c00 + c01) AS tnr,
             (c00 + c11)::DOUBLE / (c00 + c01 + c10 + c11) AS acc FROM c),
r AS (SELECT 1 AS class, c11 AS tp, c01 AS fp, c10 AS fn, * FROM k
      UNION ALL SELECT 0, c00, c10, c01, * FROM k)
SELECT class, tp, fp, fn, tp + fn AS support,
       CASE WHEN tp + fp > 0 THEN tp::DOUBLE / (tp + fp) END AS precision,
       CASE WHEN tp + fn > 0 THEN tp::DOUBLE / (tp + fn) END AS recall,
       CASE WHEN tp > 0 THEN 2.0 * tp / (2 * tp + fp + fn) END AS f1,
       acc AS accuracy, sqrt(tpr * tnr) AS g_mean, (1 + 0.1 * (tpr - tnr)) * tpr * tnr AS iba
FROM r
"""
