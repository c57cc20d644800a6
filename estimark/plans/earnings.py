"""Regression of post-programme earnings: robust errors, diagnostics, penalised and quantile fits.

Every fit is driven by cross-product matrices aggregated in Spark (one pass,
partial aggregation), solved on the driver as k x k systems; row-level
outputs (fitted values, intervals, residual statistics) are projections
with the coefficients as literals.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estimark.functions import dist
from estimark.operators import glm
from estimark.operators import linear as L
from estimark.operators.matching import score_buckets
from estimark.operators.quantile import fit_quantiles
from estimark.operators.scan import exact_quantiles, value_at_rank
from estimark.plans.program import clean_persons

REGRESSORS = ["treat", "age", "educ", "black", "hispan", "married", "nodegree", "re74", "re75"]
TERMS = ["intercept"] + REGRESSORS


def earnings_design(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean persons with complete regressors and outcome, as doubles plus an intercept."""
    p = clean_persons(spark, data_dir).dropna(subset=REGRESSORS + ["re78"])
    return p.select("person_id", F.lit(1.0).alias("intercept"),
                    *[F.col(c).cast("double").alias(c) for c in REGRESSORS], F.col("re78").cast("double").alias("re78"))


def _fit(d: DataFrame) -> L.LinearModel:
    return L.fit_linear(d, "re78", TERMS)[()]


def earnings_ols_robust(spark: SparkSession, data_dir: str) -> DataFrame:
    """OLS of earnings with classical and HC0-HC3 standard errors."""
    d = earnings_design(spark, data_dir)
    models = L.fit_linear(d, "re78", TERMS)
    m = models[()]
    n, k = m.n, m.k
    h = L.leverage_col(TERMS)
    meats = {
        "hc0": L.meat_by_rows(d, models, TERMS, "re78", [])[()],
        "hc2": L.meat_by_rows(d, models, TERMS, "re78", [], row_weight=1 / (1 - h))[()],
        "hc3": L.meat_by_rows(d, models, TERMS, "re78", [], row_weight=1 / ((1 - h) * (1 - h)))[()],
    }
    vc = {"classical": m.classical_vcov(),
          "hc0": L.sandwich(m.xtx_inv, meats["hc0"]),
          "hc1": L.sandwich(m.xtx_inv, meats["hc0"]) * n / (n - k),
          "hc2": L.sandwich(m.xtx_inv, meats["hc2"]),
          "hc3": L.sandwich(m.xtx_inv, meats["hc3"])}
    rows = []
    for kind, v in vc.items():
        for r in L.coef_table(m, v, n - k):
            rows.append((kind, r["term"], r["estimate"], r["std_error"], r["t_stat"], r["p_value"],
                         r["ci_low"], r["ci_high"]))
    return spark.createDataFrame(rows, "kind string, term string, estimate double, std_error double, "
                                       "t_stat double, p_value double, ci_low double, ci_high double")


def ordered_lag_sum(df: DataFrame, order_col: str, value_col: str) -> float:
    """Sum of squared successive differences of ``value_col`` in ``order_col`` order.

    Rows are split into order buckets of similar size; each bucket is scanned
    by a window of its own, and the first row of a bucket takes its
    predecessor from a small table of bucket-final values.
    """
    b = score_buckets(df.select(order_col, value_col), order_col)
    w = Window.partitionBy("__bucket").orderBy(order_col)
    inner = b.withColumn("__prev", F.lag(value_col).over(w))
    last = b.groupBy("__bucket").agg(F.max_by(F.col(value_col), F.col(order_col)).alias("__last"))
    prev_last = last.select("__bucket", F.lag("__last").over(Window.orderBy("__bucket")).alias("__carry"))
    joined = inner.join(prev_last, "__bucket", "left")
    prev = F.coalesce(F.col("__prev"), F.col("__carry"))
    return float(joined.agg(F.sum(F.pow(F.col(value_col) - prev, 2))).first()[0] or 0.0)


def earnings_ols_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """R-squared, F test, information criteria, Jarque-Bera, Durbin-Watson and condition number."""
    d = earnings_design(spark, data_dir)
    m = _fit(d)
    n, k = m.n, m.k
    e = L.residual_col(TERMS, "re78")
    withb = L.attach_coefficients(d, {(): m}, []).withColumn("__e", e)
    mom = withb.agg(F.avg("__e").alias("m"), F.avg("re78").alias("ybar")).first()
    c = withb.select(F.col("__e") - F.lit(mom["m"]), "person_id").toDF("__c", "person_id")
    r = c.agg(F.avg(F.pow("__c", 2)).alias("m2"), F.avg(F.pow("__c", 3)).alias("m3"),
              F.avg(F.pow("__c", 4)).alias("m4")).first()
    sse = m.sse
    sst = m.yty - n * mom["ybar"] ** 2
    r2 = 1 - sse / sst
    adj = 1 - (1 - r2) * (n - 1) / (n - k)
    f = (r2 / (k - 1)) / ((1 - r2) / (n - k))
    fp = dist.f_sf(f, k - 1, n - k)
    ll = -n / 2 * (math.log(2 * math.pi * sse / n) + 1)
    skew = r["m3"] / r["m2"] ** 1.5
    kurt = r["m4"] / r["m2"] ** 2
    jb = n / 6 * (skew ** 2 + (kurt - 3) ** 2 / 4)
    dw = ordered_lag_sum(withb.select("person_id", F.col("__e")), "person_id", "__e") / sse
    ev = np.linalg.eigvalsh(m.xtx)
    cond = math.sqrt(ev.max() / ev.min()) if ev.min() > 0 else None
    row = (int(n), int(k), r2, adj, f, fp, ll, 2 * k - 2 * ll, k * math.log(n) - 2 * ll, jb,
           dist.chi2_sf(jb, 2), dw, cond)
    return spark.createDataFrame([row], "n bigint, k int, r2 double, adj_r2 double, f_stat double, "
                                        "f_p_value double, loglik double, aic double, bic double, "
                                        "jarque_bera double, jb_p_value double, durbin_watson double, "
                                        "condition_number double")


def earnings_prediction_intervals(spark: SparkSession, data_dir: str, level: float = 0.95) -> DataFrame:
    """Per-person confidence interval for mean earnings and prediction interval for a new draw."""
    d = earnings_design(spark, data_dir)
    m = _fit(d)
    q = dist.t_ppf(0.5 + level / 2, m.df_resid)
    s = math.sqrt(m.sigma2)
    withb = L.attach_coefficients(d, {(): m}, [], with_inverse=True)
    fitted = L.fitted_col(TERMS)
    h = L.leverage_col(TERMS)
    return withb.select("person_id", fitted.alias("fitted"), h.alias("__h")).select(
        "person_id", "fitted",
        (F.col("fitted") - q * s * F.sqrt("__h")).alias("mean_low"),
        (F.col("fitted") + q * s * F.sqrt("__h")).alias("mean_high"),
        (F.col("fitted") - q * s * F.sqrt(1 + F.col("__h"))).alias("obs_low"),
        (F.col("fitted") + q * s * F.sqrt(1 + F.col("__h"))).alias("obs_high"))


def employment_logistic_glm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression of employment after the programme with Wald inference."""
    d = earnings_design(spark, data_dir).withColumn("employed", (F.col("re78") > 0).cast("double"))
    fit = glm.fit_logistic(d, "employed", REGRESSORS)
    z = 1.959963984540054
    rows = []
    for i, term in enumerate(fit.terms):
        if not fit.converged or fit.vcov is None:
            rows.append((term, None, None, None, None, None, None, False))
            continue
        est = float(fit.beta[i])
        se = math.sqrt(fit.vcov[i, i])
        zs = est / se
        rows.append((term, est, se, zs, 2 * dist.norm_sf(abs(zs)), est - z * se, est + z * se, True))
    return spark.createDataFrame(rows, "term string, estimate double, std_error double, z_stat double, "
                                       "p_value double, ci_low double, ci_high double, converged boolean")


RIDGE_LAMBDAS = (0.1, 1.0, 10.0, 100.0)


def earnings_ridge(spark: SparkSession, data_dir: str, lambdas=RIDGE_LAMBDAS) -> DataFrame:
    """Ridge coefficients for several penalties from one cross-product pass; intercept unpenalised."""
    d = earnings_design(spark, data_dir)
    n, _, g = L.collect_cross_products(d, TERMS + ["re78"])[()]
    k = len(TERMS)
    xtx, xty = g[:k, :k], g[:k, k]
    pen = np.eye(k)
    pen[0, 0] = 0.0
    rows = []
    for lam in lambdas:
        beta = np.linalg.solve(xtx + lam * pen, xty)
        rows += [(float(lam), t, float(b)) for t, b in zip(TERMS, beta)]
    return spark.createDataFrame(rows, "lambda double, term string, estimate double")


def lasso_gram(xtx: np.ndarray, xty: np.ndarray, n: int, alpha: float, penalised: np.ndarray,
               max_iter: int = 100000, tol: float = 1e-12) -> np.ndarray:
    """Coordinate descent for RSS/(2n) + alpha * sum |b_j| (penalised j) on a cross-product matrix."""
    k = len(xty)
    beta = np.zeros(k)
    diag = np.diag(xtx) / n
    grad_base = xty / n
    for _ in range(max_iter):
        delta = 0.0
        for j in range(k):
            if diag[j] <= 0:
                continue
            r = grad_base[j] - (xtx[j] @ beta) / n + diag[j] * beta[j]
            if penalised[j]:
                new = math.copysign(max(abs(r) - alpha, 0.0), r) / diag[j]
            else:
                new = r / diag[j]
            delta = max(delta, abs(new - beta[j]) * math.sqrt(diag[j]))
            beta[j] = new
        if delta < tol * (1 + np.abs(beta).max()):
            break
    return beta


LASSO_ALPHAS = (1.0, 10.0, 100.0, 1000.0, 10000.0)


def earnings_lasso_path(spark: SparkSession, data_dir: str, alphas=LASSO_ALPHAS) -> DataFrame:
    """Lasso path on training rows with train and test error per penalty, from two cross-product matrices."""
    d = earnings_design(spark, data_dir).withColumn("is_train", F.col("person_id") % 5 != 0)
    grams = L.collect_cross_products(d, TERMS + ["re78"], ["is_train"])
    k = len(TERMS)
    n_tr, _, gtr = grams[(True,)]
    n_te, _, gte = grams.get((False,), (0, 0.0, np.zeros_like(gtr)))
    # centre the regressors with the train means so the unpenalised intercept decouples
    xtx, xty = gtr[:k, :k], gtr[:k, k]
    pen = np.array([False] + [True] * (k - 1))
    rows = []
    for a in alphas:
        beta = _lasso_centred(xtx, xty, n_tr, a)
        nz = int(np.sum(np.abs(beta[1:]) > 0))
        tr = float(gtr[k, k] - 2 * beta @ xty + beta @ xtx @ beta) / n_tr
        te = float(gte[k, k] - 2 * beta @ gte[:k, k] + beta @ gte[:k, :k] @ beta) / n_te if n_te else None
        rows += [(float(a), t, float(b), nz, tr, te) for t, b in zip(TERMS, beta)]
    del pen
    return spark.createDataFrame(rows, "alpha double, term string, estimate double, n_nonzero int, "
                                       "train_mse double, test_mse double")


def _lasso_centred(xtx: np.ndarray, xty: np.ndarray, n: int, alpha: float) -> np.ndarray:
    k = len(xty)
    mean = xtx[0, 1:] / n
    ybar = xty[0] / n
    cxx = xtx[1:, 1:] - n * np.outer(mean, mean)
    cxy = xty[1:] - n * mean * ybar
    slopes = lasso_gram(cxx, cxy, n, alpha, np.ones(k - 1, dtype=bool))
    return np.r_[ybar - mean @ slopes, slopes]


QR_TAUS = (0.25, 0.5, 0.75)


def earnings_quantile_regression(spark: SparkSession, data_dir: str, taus=QR_TAUS) -> DataFrame:
    """Linear quantile regression: coefficients that minimise the check loss, with kernel sandwich errors."""
    d = earnings_design(spark, data_dir).cache()
    try:
        ols = _fit(d)
        fits = fit_quantiles(d, "re78", TERMS, taus)
        k = len(TERMS)
        # tau(1 - tau) J^-1 (X'X) J^-1, J = sum 1{|u| <= h} x x' / (2h)
        h = 1.06 * math.sqrt(ols.sigma2) * ols.n ** (-0.2)

        def density(a):
            near = [a[np.abs(a[:, k] - a[:, :k] @ fits[t][0]) <= h, :k] for t in taus]
            return np.concatenate([(x.T @ x).ravel() / (2 * h) for x in near])

        parts = L.batch_sum(d, TERMS + ["re78"], density).reshape(len(taus), k, k)
        rows = []
        for t, part in zip(taus, parts):
            beta, objective = fits[t]
            inverse, _ = L.safe_inverse(part)
            var = np.diag(t * (1 - t) * inverse @ ols.xtx @ inverse)
            rows += [(float(t), term, float(b), objective, math.sqrt(v) if v >= 0 else None)
                     for term, b, v in zip(TERMS, beta, var)]
        return spark.createDataFrame(rows, "tau double, term string, estimate double, objective double, "
                                           "std_error double")
    finally:
        d.unpersist()


def earnings_quantile_conformal_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """95% earnings intervals from quantile regressions at 2.5% and 97.5%, widened by their misses.

    Persons with ids divisible by 5 are predicted.  One fold of the others
    calibrates: each end moves out by the 95th percentile of how far earnings fell
    beyond it.  The remaining persons fit both regressions.
    """
    d = earnings_design(spark, data_dir)
    fold = F.when(F.col("person_id") % 5 == 0, -1).otherwise(F.floor(F.col("person_id") % 25 / 5))
    d = d.withColumn("fold", fold.cast("int")).cache()
    try:
        fits = fit_quantiles(d.where("fold > 0"), "re78", TERMS, (0.025, 0.975))
        ends = [sum((F.lit(float(b)) * F.col(c) for b, c in zip(beta, TERMS)), F.lit(0.0)) for beta, _ in fits.values()]
        calibration = d.where("fold = 0").select(F.greatest(ends[0] - F.col("re78"), F.lit(0.0)).alias("under"),
                                                 F.greatest(F.col("re78") - ends[1], F.lit(0.0)).alias("over"))
        m = calibration.count()
        rank = -(-19 * (m + 1) // 20)
        misses = [value_at_rank(calibration, c, rank - 1) if rank <= m else math.inf for c in ("under", "over")]
    finally:
        d.unpersist()
    return d.where("fold = -1").select("person_id", "re78", (ends[0] - misses[0]).alias("low"),
                                       (ends[1] + misses[1]).alias("high")) \
        .withColumn("covered", F.col("re78").between(F.col("low"), F.col("high")))


def interval_coverage(intervals: DataFrame) -> DataFrame:
    """Share of rows inside their interval and mean width."""
    return intervals.agg(F.count("*").alias("n"), F.avg(F.col("covered").cast("int")).alias("coverage"),
                         F.avg(F.col("high") - F.col("low")).alias("mean_width"))


def earnings_density(spark: SparkSession, data_dir: str, bins: int = 30, grid: int = 100) -> DataFrame:
    """Histogram (density scale) and Gaussian kernel density of earnings per arm."""
    p = clean_persons(spark, data_dir).where(F.col("re78").isNotNull()).select("treat", "re78")
    st = p.groupBy("treat").agg(F.min("re78").alias("lo"), F.max("re78").alias("hi"),
                                F.count(F.lit(1)).alias("n"), F.stddev_samp("re78").alias("sd"))
    width = (F.col("hi") - F.col("lo")) / bins
    j = p.join(F.broadcast(st), "treat")
    idx = F.least(F.floor(F.try_divide(F.col("re78") - F.col("lo"), width)), F.lit(bins - 1))
    idx = F.coalesce(idx, F.lit(0)).cast("int")
    counts = j.groupBy("treat", idx.alias("idx")).agg(F.count(F.lit(1)).alias("c"))
    allbins = st.select("treat", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("idx"))
    hist = allbins.join(counts, ["treat", "idx"], "left").join(st, "treat").select(
        "treat", F.lit("hist").alias("kind"), F.col("idx").cast("int").alias("idx"),
        (F.col("lo") + F.col("idx") * width).alias("x"),
        F.try_divide(F.coalesce(F.col("c"), F.lit(0)).cast("double"), F.col("n") * width).alias("value"))
    # KDE on distinct values with their counts against a broadcast grid of points
    vals = p.groupBy("treat", "re78").agg(F.count(F.lit(1)).alias("c"))
    gpts = st.select("treat", "n", F.explode(F.sequence(F.lit(0), F.lit(grid - 1))).alias("idx"),
                     "lo", "hi", (F.col("sd") * F.pow(F.col("n"), -0.2)).alias("h"))
    gpts = gpts.withColumn("x", F.col("lo") + F.col("idx") * (F.col("hi") - F.col("lo")) / (grid - 1))
    z = (F.col("x") - F.col("re78")) / F.col("h")
    kern = F.exp(-0.5 * z * z) / math.sqrt(2 * math.pi) / F.col("h")
    kde = vals.join(F.broadcast(gpts), "treat").groupBy("treat", "idx", "x", "n").agg(
        F.sum(F.col("c") * kern).alias("s")).select(
        "treat", F.lit("kde").alias("kind"), F.col("idx").cast("int").alias("idx"), "x",
        (F.col("s") / F.col("n")).alias("value"))
    return hist.unionByName(kde).select(F.col("treat").cast("int").alias("treat"), "kind", "idx", "x", "value")


def earnings_qq_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample quantiles of earnings against normal quantiles at p = 0.01 .. 0.99."""
    p = clean_persons(spark, data_dir).where(F.col("re78").isNotNull())
    probs = [round(i / 100, 2) for i in range(1, 100)]
    q = exact_quantiles(p, [], "re78", probs)
    mom = p.agg(F.avg("re78").alias("m"), F.stddev_samp("re78").alias("s")).first()
    zq = spark.createDataFrame([(pp, dist.norm_ppf(pp)) for pp in probs], "p double, z double")
    return q.join(F.broadcast(zq), "p").select(
        "p", F.col("q").alias("sample_q"), (F.lit(mom["m"]) + F.lit(mom["s"]) * F.col("z")).alias("normal_q"))


def univariate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """IQR, z-score and Hampel outlier flags for each earnings column."""
    p = clean_persons(spark, data_dir)
    long = p.select("person_id", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in ("re74", "re75", "re78")
    ])).alias("__c")).select("person_id", "__c.column_name", "__c.value").where(F.col("value").isNotNull())
    q = exact_quantiles(long, ["column_name"], "value", [0.25, 0.5, 0.75]).groupBy("column_name").agg(
        F.max(F.when(F.col("p") == 0.25, F.col("q"))).alias("q1"),
        F.max(F.when(F.col("p") == 0.5, F.col("q"))).alias("med"),
        F.max(F.when(F.col("p") == 0.75, F.col("q"))).alias("q3"))
    mom = long.groupBy("column_name").agg(F.avg("value").alias("mean"), F.stddev_pop("value").alias("sdp"))
    j = long.join(F.broadcast(q), "column_name").join(F.broadcast(mom), "column_name")
    j = j.withColumn("__ad", F.abs(F.col("value") - F.col("med")))
    mad = exact_quantiles(j, ["column_name"], "__ad", [0.5]).select("column_name", F.col("q").alias("mad"))
    j = j.join(F.broadcast(mad), "column_name")
    iqr = F.col("q3") - F.col("q1")
    iqr_flag = (F.col("value") < F.col("q1") - 1.5 * iqr) | (F.col("value") > F.col("q3") + 1.5 * iqr)
    z_flag = F.coalesce(F.abs(F.col("value") - F.col("mean")) > 3 * F.col("sdp"), F.lit(False))
    hampel = (F.col("mad") > 0) & (F.col("__ad") > 3 * F.col("mad"))
    return j.select("person_id", "column_name", F.col("value").cast("double").alias("value"),
                    iqr_flag.alias("iqr_flag"), z_flag.alias("z_flag"), hampel.alias("hampel_flag"),
                    (iqr_flag | z_flag | hampel).alias("any_flag"))
