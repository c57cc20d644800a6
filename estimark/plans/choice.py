"""Travel-mode choice: validation, wide/long reshaping and logit models.

A choice set has at most four alternatives, so each case is packed into one
wide row (availability, time, cost and choice per alternative).  Every
likelihood pass is then one vectorised NumPy reduction per Arrow batch of
cases (:func:`estimark.operators.linear.batch_sum`), returning only
parameter-sized sums: log-likelihood, gradient, Hessian and the outer
product of per-case scores for sandwich errors.  The bootstrap refits all
replicates together, one pass per Newton step, with Poisson case weights
drawn from a hash of (case, replicate).
"""

from __future__ import annotations

import math
import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estimark.functions import dist
from estimark.operators.linear import batch_sum
from estimark.sources.tables import read_table

ALTS = ["car", "bus", "rail", "air"]
TERMS = ["asc_car", "asc_rail", "asc_air", "b_time", "b_cost"]


def validate_choices(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(available rows of valid cases, quarantined cases with a reason)."""
    rows = raw.dropDuplicates()
    avail = F.col("available") == 1
    per = rows.groupBy("case_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("alt").alias("n_alts"),
        F.sum(F.when(~F.col("alt").isin(*ALTS) | F.col("alt").isNull(), 1).otherwise(0)).alias("bad_alt"),
        F.sum(F.when(F.col("chosen") == 1, 1).otherwise(0)).alias("n_chosen"),
        F.sum(F.when((F.col("chosen") == 1) & ~avail, 1).otherwise(0)).alias("chosen_unavail"),
        F.sum(F.when(avail & (F.col("travel_time").isNull() | (F.col("travel_time") < 0) |
                              F.col("cost").isNull() | (F.col("cost") < 0)), 1).otherwise(0)).alias("bad_attr"),
        F.sum(F.when(avail, 1).otherwise(0)).alias("n_avail"))
    reason = F.concat_ws("; ",
                         F.when(F.col("n_rows") > F.col("n_alts"), F.lit("repeated alternative")),
                         F.when(F.col("bad_alt") > 0, F.lit("unknown alternative")),
                         F.when(F.col("n_chosen") != 1, F.lit("not exactly one chosen row")),
                         F.when(F.col("chosen_unavail") > 0, F.lit("chosen alternative unavailable")),
                         F.when(F.col("bad_attr") > 0, F.lit("missing or negative time or cost")),
                         F.when(F.col("n_avail") < 2, F.lit("fewer than two available alternatives")))
    per = per.withColumn("reason", reason)
    bad = per.where(F.col("reason") != "").select("case_id", "reason")
    clean = rows.join(bad, "case_id", "left_anti").where(avail)
    return clean.select("case_id", "alt", "chosen", "available", "travel_time", "cost", "income", "party_size"), bad


def clean_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_choices(read_table(spark, data_dir, "trip_choices"))[0]


def trip_choices_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Available rows of valid choice sets."""
    return clean_choices(spark, data_dir)


def run_trip_choices_validate(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Write the clean choice table and the quarantined cases; report counts."""
    raw = read_table(spark, data_dir, "trip_choices")
    clean, bad = validate_choices(raw)
    clean.write.mode("overwrite").parquet(os.path.join(out_dir, "choices"))
    bad.write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine"))
    kept = spark.read.parquet(os.path.join(out_dir, "choices")).select("case_id").distinct().count()
    return {"cases_read": raw.select("case_id").distinct().count(),
            "quarantined": spark.read.parquet(os.path.join(out_dir, "quarantine")).count(), "kept": kept}


def wide_cases(clean: DataFrame) -> DataFrame:
    """One row per case: income, party size, chosen alternative and time/cost per alternative."""
    g = clean.groupBy("case_id").agg(
        F.first("income").alias("income"), F.first("party_size").alias("party_size"),
        F.max(F.when(F.col("chosen") == 1, F.col("alt"))).alias("chosen_alt"),
        *[F.max(F.when(F.col("alt") == a, F.col("travel_time"))).alias(f"time_{a}") for a in ALTS],
        *[F.max(F.when(F.col("alt") == a, F.col("cost"))).alias(f"cost_{a}") for a in ALTS])
    return g.select("case_id", "income", "party_size", "chosen_alt",
                    *[c for a in ALTS for c in (f"time_{a}", f"cost_{a}")])


def mode_choice_to_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide form of the clean choice table (one row per case)."""
    return wide_cases(clean_choices(spark, data_dir))


def to_long(wide: DataFrame) -> DataFrame:
    """Melt the wide table back to available long rows."""
    rows = F.array(*[F.struct(F.lit(a).alias("alt"), F.col(f"time_{a}").alias("travel_time"),
                              F.col(f"cost_{a}").alias("cost")) for a in ALTS])
    return wide.select("case_id", "income", "party_size", "chosen_alt", F.explode(rows).alias("r")) \
        .where(F.col("r.travel_time").isNotNull()).select(
        "case_id", "r.alt", (F.col("r.alt") == F.col("chosen_alt")).cast("int").alias("chosen"),
        F.lit(1).alias("available"), "r.travel_time", "r.cost", "income", "party_size")


# ----------------------------------------------------------------------------- likelihood
MATRIX_COLS = ["case_id"] + [f"{k}_{a}" for a in ALTS for k in ("av", "t", "c", "y")]


def case_matrix(clean: DataFrame) -> DataFrame:
    w = clean.groupBy("case_id").agg(
        *[F.max(F.when(F.col("alt") == a, 1.0)).alias(f"av_{a}") for a in ALTS],
        *[F.max(F.when(F.col("alt") == a, F.col("travel_time"))).alias(f"t_{a}") for a in ALTS],
        *[F.max(F.when(F.col("alt") == a, F.col("cost"))).alias(f"c_{a}") for a in ALTS],
        *[F.max(F.when((F.col("alt") == a) & (F.col("chosen") == 1), 1.0)).alias(f"y_{a}") for a in ALTS])
    return w.select("case_id", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in MATRIX_COLS[1:]]).cache()


def _unpack(a: np.ndarray):
    n = len(a)
    blk = a[:, 1:].reshape(n, 4, 4)  # per alternative: av, t, c, y
    return a[:, 0], blk[:, :, 0], blk[:, :, 1], blk[:, :, 2], blk[:, :, 3]


def _design(t: np.ndarray, c: np.ndarray) -> np.ndarray:
    """x[n, alt, k] for the five terms: asc_car, asc_rail, asc_air, time, cost."""
    n = len(t)
    x = np.zeros((n, 4, 5))
    x[:, 0, 0] = 1.0
    x[:, 2, 1] = 1.0
    x[:, 3, 2] = 1.0
    x[:, :, 3] = t
    x[:, :, 4] = c
    return x


def _logit_parts(beta: np.ndarray, av, t, c, y, w=None):
    x = _design(t, c)
    v = x @ beta
    v = np.where(av > 0, v, -np.inf)
    m = v.max(axis=1, keepdims=True)
    e = np.where(av > 0, np.exp(v - m), 0.0)
    p = e / e.sum(axis=1, keepdims=True)
    ll_c = (np.where(y > 0, v, 0.0).sum(axis=1) - (m[:, 0] + np.log(e.sum(axis=1))))
    xbar = (p[:, :, None] * x).sum(axis=1)
    score = (y[:, :, None] * x).sum(axis=1) - xbar
    dx = x - xbar[:, None, :]
    hess_c = -np.einsum("na,nak,nal->nkl", p, dx, dx)
    if w is None:
        w = np.ones(len(t))
    return ll_c, score, hess_c, w


def _cl_pass(data: DataFrame, beta: np.ndarray):
    def fn(a):
        _, av, t, c, y = _unpack(a)
        ll_c, s, h, w = _logit_parts(beta, av, t, c, y)
        return [ll_c.sum(), *s.sum(axis=0), *h.sum(axis=0).ravel(), *(s.T @ s).ravel(), float(len(a))]
    tot = batch_sum(data, MATRIX_COLS, fn)
    k = len(beta)
    ll = float(tot[0])
    g = tot[1:1 + k]
    h = tot[1 + k:1 + k + k * k].reshape(k, k)
    b = tot[1 + k + k * k:1 + k + 2 * k * k].reshape(k, k)
    return ll, g, h, b, int(tot[-1])


def fit_conditional_logit(data: DataFrame, max_iter: int = 50):
    beta = np.zeros(len(TERMS))
    for _ in range(max_iter):
        ll, g, h, b, n = _cl_pass(data, beta)
        step = np.linalg.solve(-h, g)
        beta = beta + step
        if np.max(np.abs(step)) < 1e-10:
            break
    else:
        raise ArithmeticError(f"the logit did not settle in {max_iter} steps")
    ll, g, h, b, n = _cl_pass(data, beta)
    return beta, ll, h, b, n


def mode_choice_conditional_logit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conditional logit of mode on time and cost with alternative constants (bus is the base)."""
    data = case_matrix(clean_choices(spark, data_dir))
    beta, ll, h, b, n = fit_conditional_logit(data)
    data.unpersist()
    vc = np.linalg.inv(-h)
    robust = vc @ b @ vc
    rows = []
    for i, t in enumerate(TERMS):
        se = math.sqrt(vc[i, i])
        z = float(beta[i]) / se
        rows.append((t, float(beta[i]), se, z, 2 * dist.norm_sf(abs(z)), math.sqrt(robust[i, i]), n))
    return spark.createDataFrame(rows, "term string, estimate double, std_error double, z_stat double, "
                                       "p_value double, robust_se double, n_cases bigint")


def mode_choice_fit_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-likelihoods, McFadden R-squared, LR test, AIC, BIC and odds ratios of the conditional logit."""
    data = case_matrix(clean_choices(spark, data_dir))
    beta, ll, _, _, n = fit_conditional_logit(data)
    null = _cl_pass(data, np.zeros(len(TERMS)))[0]
    data.unpersist()
    k = len(TERMS)
    lr = 2 * (ll - null)
    return spark.createDataFrame([(ll, null, 1 - ll / null, lr, dist.chi2_sf(lr, k), 2 * k - 2 * ll,
                                   k * math.log(n) - 2 * ll, math.exp(float(beta[3])), math.exp(float(beta[4])))],
                                 "loglik double, null_loglik double, mcfadden_r2 double, lr_stat double, "
                                 "lr_p_value double, aic double, bic double, odds_time double, odds_cost double")


GIVEN = {"asc_bus": 0.0, "asc_car": 0.9, "asc_rail": 0.6, "asc_air": -0.4, "b_time": -0.01, "b_cost": -0.03}


def mode_choice_probabilities(spark: SparkSession, data_dir: str, coef: dict | None = None) -> DataFrame:
    """Choice probabilities under given coefficients: max-shifted softmax within each case."""
    from pyspark.sql import Window
    coef = coef or GIVEN
    c = clean_choices(spark, data_dir)
    asc = F.coalesce(F.element_at(F.create_map(*[x for a in ALTS for x in (F.lit(a), F.lit(coef[f"asc_{a}"]))]),
                                  F.col("alt")), F.lit(0.0))
    v = asc + F.lit(coef["b_time"]) * F.col("travel_time") + F.lit(coef["b_cost"]) * F.col("cost")
    w = Window.partitionBy("case_id")
    c = c.withColumn("__v", v).withColumn("__e", F.exp(F.col("__v") - F.max("__v").over(w)))
    return c.select("case_id", "alt", (F.col("__e") / F.sum("__e").over(w)).alias("prob"), "chosen")


def trip_fare_scenario(spark: SparkSession, data_dir: str, mode: str = "rail", factor: float = 0.9) -> DataFrame:
    """Trips per mode under the fitted choice model, now and with one mode's fares multiplied by ``factor``."""
    data = case_matrix(clean_choices(spark, data_dir))
    beta = fit_conditional_logit(data)[0]
    changed = np.array([factor if a == mode else 1.0 for a in ALTS])

    def trips(a):
        _, av, t, c, y = _unpack(a)
        sums = [y.sum(axis=0)]
        for cost in (c, c * changed):
            v = np.where(av > 0, _design(t, cost) @ beta, -np.inf)
            e = np.exp(v - v.max(axis=1, keepdims=True))
            sums.append((e / e.sum(axis=1, keepdims=True)).sum(axis=0))
        return np.concatenate(sums)
    total = batch_sum(data, MATRIX_COLS, trips).reshape(3, len(ALTS))
    data.unpersist()
    return spark.createDataFrame(
        [(a, int(round(o)), float(now), float(then), float(then / now - 1)) for a, o, now, then in zip(ALTS, *total)],
        "alt string, observed bigint, trips_now double, trips_then double, change double")


def binary_car_rail_logit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary logit of car against rail on the time difference, Hessian and sandwich errors."""
    c = clean_choices(spark, data_dir)
    w = c.groupBy("case_id").agg(
        F.max(F.when(F.col("alt") == "car", F.col("travel_time"))).alias("tc"),
        F.max(F.when(F.col("alt") == "rail", F.col("travel_time"))).alias("tr"),
        F.max(F.when((F.col("alt") == "car") & (F.col("chosen") == 1), 1.0).otherwise(0.0)).alias("ycar"),
        F.max(F.when((F.col("alt") == "rail") & (F.col("chosen") == 1), 1.0).otherwise(0.0)).alias("yrail"))
    d = w.where(F.col("tc").isNotNull() & F.col("tr").isNotNull() & ((F.col("ycar") + F.col("yrail")) == 1)) \
        .select((F.col("tc") - F.col("tr")).alias("dt"), "ycar").cache()
    beta = np.zeros(2)

    def pass_(b):
        def fn(a):
            x = np.column_stack([np.ones(len(a)), a[:, 0]])
            y = a[:, 1]
            eta = x @ b
            p = 1 / (1 + np.exp(-eta))
            s = x * (y - p)[:, None]
            return [float(np.sum(y * eta - np.logaddexp(0, eta))), *s.sum(0),
                    *(-(x * (p * (1 - p))[:, None]).T @ x).ravel(), *(s.T @ s).ravel(), float(len(a))]
        t = batch_sum(d, ["dt", "ycar"], fn)
        return float(t[0]), t[1:3], t[3:7].reshape(2, 2), t[7:11].reshape(2, 2), int(t[11])
    for _ in range(50):
        ll, g, h, bb, n = pass_(beta)
        step = np.linalg.solve(-h, g)
        beta = beta + step
        if np.max(np.abs(step)) < 1e-10:
            break
    ll, g, h, bb, n = pass_(beta)
    d.unpersist()
    vc = np.linalg.inv(-h)
    rob = vc @ bb @ vc
    null = n * math.log(0.5)
    rows = [(t, float(beta[i]), math.sqrt(vc[i, i]), math.sqrt(rob[i, i]), ll, null, 1 - ll / null, 4 - 2 * ll,
             2 * math.log(n) - 2 * ll, n) for i, t in enumerate(["asc", "b"])]
    return spark.createDataFrame(rows, "term string, estimate double, hessian_se double, robust_se double, "
                                       "loglik double, null_loglik double, rho2 double, aic double, bic double, "
                                       "n bigint")


# ----------------------------------------------------------------------------- nested logit
NEST_OF = np.array([0, 1, 1, 2])  # car, {bus, rail}, air


def _nested_ll(theta: np.ndarray, av, t, c, y) -> np.ndarray:
    beta, lam = theta[:5], theta[5]
    x = _design(t, c)
    v = x @ beta
    lam_alt = np.where(NEST_OF == 1, lam, 1.0)
    z = np.where(av > 0, v / lam_alt, -np.inf)
    ll = np.zeros(len(t))
    iv = np.full((len(t), 3), -np.inf)
    for m in range(3):
        zm = np.where(NEST_OF[None, :] == m, z, -np.inf)
        mx = zm.max(axis=1)
        ok = np.isfinite(mx)
        s = np.where(ok, np.log(np.where(np.isfinite(zm), np.exp(zm - np.where(ok, mx, 0)[:, None]), 0).sum(1)
                                + (~ok)) + np.where(ok, mx, 0), -np.inf)
        iv[:, m] = s
    lam_n = np.array([1.0, lam, 1.0])
    top = iv * lam_n
    tmax = np.max(np.where(np.isfinite(top), top, -np.inf), axis=1)
    denom = np.log(np.where(np.isfinite(top), np.exp(top - tmax[:, None]), 0).sum(1)) + tmax
    ch = np.argmax(y, axis=1)
    mch = NEST_OF[ch]
    ll = lam_n[mch] * iv[np.arange(len(t)), mch] - denom + z[np.arange(len(t)), ch] - iv[np.arange(len(t)), mch]
    return ll


def _nested_scores(data: DataFrame, theta: np.ndarray, h: float = 1e-5, hessian: bool = False):
    k = len(theta)

    def fn(a):
        _, av, t, c, y = _unpack(a)
        base = _nested_ll(theta, av, t, c, y)
        grads = np.zeros((len(a), k))
        for j in range(k):
            e = np.zeros(k)
            e[j] = h
            grads[:, j] = (_nested_ll(theta + e, av, t, c, y) - _nested_ll(theta - e, av, t, c, y)) / (2 * h)
        out = [base.sum(), *grads.sum(0), *(grads.T @ grads).ravel()]
        if hessian:
            hs = np.zeros((k, k))
            for j in range(k):
                e = np.zeros(k)
                e[j] = h * 10
                gp = np.zeros(k)
                gm = np.zeros(k)
                for i in range(k):
                    f = np.zeros(k)
                    f[i] = h
                    gp[i] = (_nested_ll(theta + e + f, av, t, c, y) - _nested_ll(theta + e - f, av, t, c, y)).sum()
                    gm[i] = (_nested_ll(theta - e + f, av, t, c, y) - _nested_ll(theta - e - f, av, t, c, y)).sum()
                hs[:, j] = (gp - gm) / (2 * h) / (2 * h * 10)
            out += list(hs.ravel())
        return out
    tot = batch_sum(data, MATRIX_COLS, fn)
    ll, g, bh = float(tot[0]), tot[1:1 + k], tot[1 + k:1 + k + k * k].reshape(k, k)
    hs = tot[1 + k + k * k:].reshape(k, k) if hessian else None
    return ll, g, bh, hs


def mode_choice_nested_logit(spark: SparkSession, data_dir: str, max_iter: int = 200) -> DataFrame:
    """Nested logit with a transit nest (bus, rail) whose scale lies in [0.001, 1]; BHHH steps."""
    data = case_matrix(clean_choices(spark, data_dir))
    beta, *_ = fit_conditional_logit(data)
    theta = np.r_[beta, 1.0]
    ll_old = -math.inf
    for _ in range(max_iter):
        ll, g, bh, _ = _nested_scores(data, theta)
        step = np.linalg.solve(bh + 1e-9 * np.eye(len(theta)), g)
        for s in 0.5 ** np.arange(14):
            cand = theta + s * step
            cand[5] = min(max(cand[5], 0.001), 1.0)
            if _nested_scores(data, cand)[0] > ll:
                break
        else:  # no step raises the likelihood any more
            break
        theta = cand
        if abs(ll - ll_old) < 1e-10 * (1 + abs(ll)):
            break
        ll_old = ll
    else:
        raise ArithmeticError(f"the nested logit did not settle in {max_iter} steps")
    ll, g, bh, hs = _nested_scores(data, theta, hessian=True)
    data.unpersist()
    at_bound = theta[5] <= 0.001 + 1e-9 or theta[5] >= 1.0 - 1e-9
    try:
        vc = np.linalg.inv(-hs)
    except np.linalg.LinAlgError:
        vc = np.full((6, 6), np.nan)
    rows = []
    for i, t in enumerate(TERMS + ["lambda_transit"]):
        se = None if at_bound or not vc[i, i] > 0 else math.sqrt(vc[i, i])
        rows.append((t, float(theta[i]), se, float(ll)))
    return spark.createDataFrame(rows, "term string, estimate double, std_error double, loglik double")


# ----------------------------------------------------------------------------- bootstrap
def _hash_uniform(case_ids: np.ndarray, reps: int, seed: int) -> np.ndarray:
    """Uniforms in [0, 1) from a splitmix64 hash of (case, replicate, seed): independent of partitioning."""
    x = (case_ids.astype(np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15)
         + np.arange(reps, dtype=np.uint64)[None, :] * np.uint64(0xBF58476D1CE4E5B9) + np.uint64(seed))
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return (x >> np.uint64(11)).astype(np.float64) / float(1 << 53)


def _poisson1(u: np.ndarray) -> np.ndarray:
    cdf = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
    return np.searchsorted(cdf, u, side="right").astype(np.float64)


def mode_choice_bootstrap(spark: SparkSession, data_dir: str, reps: int = 200, seed: int = 17,
                          max_iter: int = 30) -> DataFrame:
    """Case-resampling bootstrap of the conditional logit, all replicates refitted together.

    Each replicate weights every case by a Poisson(1) draw; one pass per
    Newton step returns every replicate's gradient and Hessian.
    """
    data = case_matrix(clean_choices(spark, data_dir))
    beta0, *_ = fit_conditional_logit(data)
    k = len(TERMS)
    betas = np.tile(beta0, (reps, 1))
    active = np.ones(reps, dtype=bool)
    for _ in range(max_iter):
        state = betas.copy()

        def fn(a, state=state):
            cid, av, t, c, y = _unpack(a)
            w = _poisson1(_hash_uniform(cid.astype(np.int64), reps, seed))
            x = _design(t, c)
            out = np.zeros((reps, k + k * k))
            for r in range(reps):
                v = np.where(av > 0, x @ state[r], -np.inf)
                m = v.max(axis=1, keepdims=True)
                e = np.where(av > 0, np.exp(v - m), 0.0)
                p = e / e.sum(axis=1, keepdims=True)
                xbar = (p[:, :, None] * x).sum(axis=1)
                s = (y[:, :, None] * x).sum(axis=1) - xbar
                dx = x - xbar[:, None, :]
                wr = w[:, r]
                out[r, :k] = wr @ s
                out[r, k:] = -np.einsum("n,na,nak,nal->kl", wr, p, dx, dx).ravel()
            return out.ravel()
        tot = batch_sum(data, MATRIX_COLS, fn).reshape(reps, k + k * k)
        moved = 0.0
        for r in range(reps):
            if not active[r]:
                continue
            g, h = tot[r, :k], tot[r, k:].reshape(k, k)
            try:
                step = np.linalg.solve(-h, g)
            except np.linalg.LinAlgError:
                active[r] = False
                continue
            if not np.all(np.isfinite(step)):
                active[r] = False
                continue
            betas[r] += step
            moved = max(moved, float(np.max(np.abs(step))))
        if moved < 1e-8:
            break
    data.unpersist()
    ok = betas[active]
    rows = []
    for i, t in enumerate(TERMS):
        col = ok[:, i]
        rows.append((t, float(beta0[i]), float(np.std(col, ddof=1)), float(np.percentile(col, 2.5)),
                     float(np.percentile(col, 97.5)), int(active.sum()), int((~active).sum())))
    return spark.createDataFrame(rows, "term string, estimate double, boot_se double, ci_low double, "
                                       "ci_high double, reps_ok int, reps_failed int")
