"""Synthetic controls and matched difference in differences on the county panel.

The county rows are aggregated in Spark to a state-by-year table (population-
weighted means).  Its size is fixed by the design (states x years), so the
donor-weight problems - simplex-constrained ridge least squares, L1 weights,
the unit and time weights of synthetic DiD - are solved on that aggregated
table with projected (accelerated) gradient steps.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estimark.operators import glm
from estimark.operators import linear as L
from estimark.operators.matching import nearest_match
from estimark.plans.earnings import lasso_gram
from estimark.plans.panel import _cluster_fit, _year_dummies, _years, clean_panel, within

PRE = list(range(2008, 2014))
POST = list(range(2014, 2020))
YEARS = PRE + POST


def state_year(spark: SparkSession, data_dir: str) -> DataFrame:
    p = clean_panel(spark, data_dir).where(F.col("uninsured").isNotNull())
    return p.groupBy("state", "year").agg(
        (F.sum(F.col("uninsured") * F.col("population")) / F.sum("population")).alias("y"),
        F.max("adopted_year").alias("adopted_year"))


def _matrix(spark, data_dir):
    rows = state_year(spark, data_dir).collect()
    ys: dict = {}
    adopt: dict = {}
    for r in rows:
        ys.setdefault(r["state"], {})[r["year"]] = r["y"]
        if r["adopted_year"] is not None:
            adopt[r["state"]] = r["adopted_year"]
    complete = {s: np.array([v[y] for y in YEARS]) for s, v in ys.items() if all(y in v for y in YEARS)}
    return complete, adopt


def project_simplex(v: np.ndarray) -> np.ndarray:
    """Euclidean projection onto {w >= 0, sum w = 1}."""
    u = np.sort(v)[::-1]
    css = np.cumsum(u)
    rho = np.nonzero(u * np.arange(1, len(v) + 1) > (css - 1))[0][-1]
    theta = (css[rho] - 1) / (rho + 1.0)
    return np.maximum(v - theta, 0.0)


def simplex_ridge(x: np.ndarray, y: np.ndarray, penalty: float, iters: int = 5000) -> np.ndarray:
    """argmin ||y - X w||^2 + penalty ||w||^2 over the simplex.

    Accelerated projected gradient finds the support; an active-set pass then
    solves the KKT system on that support exactly, adding or dropping donors
    until every multiplier has the right sign.
    """
    k = x.shape[1]
    a = x.T @ x + penalty * np.eye(k)
    b = x.T @ y
    lip = 2 * np.linalg.eigvalsh(a).max()
    w = np.full(k, 1.0 / k)
    z, t = w.copy(), 1.0
    for _ in range(iters):
        w_new = project_simplex(z - (2 * (a @ z - b)) / lip)
        t_new = (1 + math.sqrt(1 + 4 * t * t)) / 2
        z = w_new + (t - 1) / t_new * (w_new - w)
        w, t = w_new, t_new
    support = set(np.nonzero(w > 1e-9)[0].tolist()) or {int(np.argmax(w))}
    for _ in range(4 * k):
        idx = sorted(support)
        n = len(idx)
        m = np.zeros((n + 1, n + 1))
        m[:n, :n] = a[np.ix_(idx, idx)]
        m[:n, n] = 0.5
        m[n, :n] = 1.0
        sol = np.linalg.solve(m, np.r_[b[idx], 1.0])
        ws = sol[:n]
        if ws.min() < -1e-14:
            support.discard(idx[int(np.argmin(ws))])
            continue
        cand = np.zeros(k)
        cand[idx] = np.maximum(ws, 0.0)
        grad = 2 * (a @ cand - b)
        mu = -grad[idx].mean()
        viol = [(grad[i] + mu, i) for i in range(k) if i not in support and grad[i] + mu < -1e-12]
        if not viol:
            return cand
        support.add(min(viol)[1])
    return w


def _fit_sc(complete: dict, treated: str, donors: list[str], penalty: float = 10.0):
    npre = len(PRE)
    x = np.column_stack([complete[d][:npre] for d in donors])
    y = complete[treated][:npre]
    w = simplex_ridge(x, y, penalty)
    synth = np.column_stack([complete[d] for d in donors]) @ w
    return w, synth


def donor_pool(complete: dict, adopt: dict) -> list[str]:
    return sorted(s for s in complete if s not in adopt)


def synthetic_control_state(spark: SparkSession, data_dir: str, treated: str = "S01") -> DataFrame:
    """Synthetic S01 from never-adopting states (simplex weights, ridge 10): yearly paths and gaps."""
    complete, adopt = _matrix(spark, data_dir)
    donors = donor_pool(complete, adopt)
    w, synth = _fit_sc(complete, treated, donors)
    y = complete[treated]
    return spark.createDataFrame([(yr, float(y[i]), float(synth[i]), float(y[i] - synth[i]))
                                  for i, yr in enumerate(YEARS)],
                                 "year int, y_treated double, y_synthetic double, gap double")


def synthetic_control_weights(spark: SparkSession, data_dir: str, treated: str = "S01") -> DataFrame:
    """Donor weights and pre/post RMSPE of the S01 synthetic control (side outputs)."""
    complete, adopt = _matrix(spark, data_dir)
    donors = donor_pool(complete, adopt)
    w, synth = _fit_sc(complete, treated, donors)
    gap = complete[treated] - synth
    pre = math.sqrt(np.mean(gap[:len(PRE)] ** 2))
    post = math.sqrt(np.mean(gap[len(PRE):] ** 2))
    return spark.createDataFrame([(d, float(v), pre, post) for d, v in zip(donors, w)],
                                 "state string, weight double, pre_rmspe double, post_rmspe double")


def synthetic_control_placebos(spark: SparkSession, data_dir: str, treated: str = "S01",
                               max_mse: float = 5.0) -> DataFrame:
    """In-space placebos: every pool state refitted as treated; RMSPE ratios and the permutation p-value."""
    complete, adopt = _matrix(spark, data_dir)
    pool = donor_pool(complete, adopt)
    rows = []
    for unit in [treated] + pool:
        donors = [d for d in pool if d != unit]
        _, synth = _fit_sc(complete, unit, donors)
        gap = complete[unit] - synth
        pre_mse = float(np.mean(gap[:len(PRE)] ** 2))
        ratio = math.sqrt(np.mean(gap[len(PRE):] ** 2)) / math.sqrt(pre_mse) if pre_mse > 0 else math.inf
        rows.append([unit, pre_mse, ratio, pre_mse <= max_mse])
    base = rows[0][2]
    kept = [r for r in rows if r[3]]
    p = sum(1 for r in kept if r[2] >= base) / len(kept) if kept else None
    return spark.createDataFrame([(r[0], r[1], float(r[2]), r[3], p) for r in rows],
                                 "state string, pre_mse double, ratio double, kept boolean, p_value double")


def synthetic_control_lasso(spark: SparkSession, data_dir: str, treated: str = "S01",
                            alpha: float = 0.1) -> DataFrame:
    """S01 against an intercept plus L1-penalised, unconstrained donor weights fitted on pre years."""
    complete, adopt = _matrix(spark, data_dir)
    donors = donor_pool(complete, adopt)
    npre = len(PRE)
    x = np.column_stack([np.ones(npre)] + [complete[d][:npre] for d in donors])
    y = complete[treated][:npre]
    xtx, xty = x.T @ x, x.T @ y
    mean = xtx[0, 1:] / npre
    cxx = xtx[1:, 1:] - npre * np.outer(mean, mean)
    cxy = xty[1:] - npre * mean * (xty[0] / npre)
    w = lasso_gram(cxx, cxy, npre, alpha, np.ones(len(donors), dtype=bool))
    b0 = xty[0] / npre - mean @ w
    synth = b0 + np.column_stack([complete[d] for d in donors]) @ w
    yt = complete[treated]
    return spark.createDataFrame([(yr, float(yt[i]), float(synth[i]), float(yt[i] - synth[i]))
                                  for i, yr in enumerate(YEARS)],
                                 "year int, y_treated double, y_synthetic double, gap double")


def synthetic_did_state(spark: SparkSession, data_dir: str, cohort: int = 2014) -> DataFrame:
    """Synthetic difference in differences: simplex unit and time weights with intercepts.

    Unit weights match the control states' pre-period path to the treated
    average up to a constant, with ridge zeta^2 T_pre; time weights match each
    control's post average by its pre years up to a constant.  The effect is
    the weighted double difference.
    """
    complete, adopt = _matrix(spark, data_dir)
    tr = sorted(s for s in complete if adopt.get(s) == cohort)
    co = donor_pool(complete, adopt)
    npre = len(PRE)
    yc = np.array([complete[s] for s in co])
    yt = np.array([complete[s] for s in tr]).mean(axis=0)
    diffs = np.diff(yc[:, :npre], axis=1)
    sigma = float(np.std(diffs, ddof=1))
    zeta = (len(tr) * len(POST)) ** 0.25 * sigma
    # unit weights with intercept: centre each series over the pre years
    xc = (yc[:, :npre] - yc[:, :npre].mean(axis=1, keepdims=True)).T
    tc = yt[:npre] - yt[:npre].mean()
    omega = simplex_ridge(xc, tc, zeta ** 2 * npre)
    # time weights with intercept: centre each pre year over control units
    post_mean = yc[:, npre:].mean(axis=1)
    xl = yc[:, :npre] - yc[:, :npre].mean(axis=0, keepdims=True)
    tl = post_mean - post_mean.mean()
    lam = simplex_ridge(xl, tl, 1e-6 * sigma ** 2 * len(co))
    treated_diff = yt[npre:].mean() - lam @ yt[:npre]
    control_diff = omega @ (post_mean - yc[:, :npre] @ lam)
    est = float(treated_diff - control_diff)
    return spark.createDataFrame([(est, len(tr), len(co), float(zeta))],
                                 "estimate double, n_treated int, n_control int, zeta double")


def matched_did(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adopting counties matched to never-adopting counties on a pre-period propensity, then two-way effects.

    The propensity is a logistic fit of adoption on pre-period county means;
    matching is 1-nearest-neighbour with replacement on its logit; the matched
    panel carries each control once per use as a frequency weight.
    """
    p = clean_panel(spark, data_dir).where(F.col("uninsured").isNotNull())
    pre = p.where(F.col("year") <= 2013).groupBy("county_id").agg(
        F.avg("uninsured").alias("m_unins"), F.avg("unemployment").alias("m_unemp"),
        F.avg("median_income").alias("m_income"), F.max(F.col("adopted_year").isNotNull().cast("int")).alias("adopt"))
    x = ["m_unins", "m_unemp", "m_income"]
    used = pre.dropna(subset=x)
    fit = glm.fit_logistic(used, "adopt", x).settled()
    scored = used.withColumn("logit", glm.linear_predictor(fit, x))
    pairs = nearest_match(scored, "county_id", "adopt", "logit")
    weights = pairs.select(F.col("county_id"), F.lit(1.0).alias("w")).unionByName(
        pairs.groupBy(F.col("match_id").alias("county_id")).agg(F.count(F.lit(1)).cast("double").alias("w")))
    weights = weights.groupBy("county_id").agg(F.sum("w").alias("w"))
    m = p.join(weights, "county_id").select("county_id", "state", "year", F.col("d").cast("double").alias("d"),
                                            "uninsured", "w")
    years = _years(m)
    m, yd = _year_dummies(m, years)
    xs = ["d"] + yd
    # county weights are constant within a county, so plain within-county means are the weighted ones
    wm = within(m, "county_id", xs + ["uninsured"])
    models = L.fit_linear(wm, "uninsured", xs, weight="w")
    meat = L.meat_by_cluster(wm, models, xs, "uninsured", [], ["state"],
                             obs_weight="w")
    mod = models[()]
    s, g = meat[()]
    v = L.sandwich(mod.xtx_inv, s) * (g / (g - 1) if g > 1 else math.nan)
    n_t = pairs.count()
    n_c = pairs.select("match_id").distinct().count()
    se = math.sqrt(v[0, 0]) if v[0, 0] >= 0 else None
    return spark.createDataFrame([("d", float(mod.beta[0]), se, int(n_t), int(n_c))],
                                 "term string, estimate double, std_error double, n_treated_counties bigint, "
                                 "n_control_counties bigint")
