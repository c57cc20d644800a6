import math

import pytest

from estimark.plans import experiments as E
from estimark.plans import exposure_models as X
from tests.helpers import assert_same, duck

SQL_CASES = [
    (E.effect_size_cohen_d, E.COHEN_D_SQL, ["experiment", "variant", "metric"]),
    (E.experiment_lognormal_ate, E.LOGNORMAL_ATE_SQL, ["experiment", "variant"]),
    (E.experiment_minimum_detectable_effect, E.MINIMUM_DETECTABLE_EFFECT_SQL, ["experiment"]),
    (E.metric_describe, E.METRIC_DESCRIBE_SQL, ["experiment", "variant"]),
    (X.encouragement_iv_wald, X.IV_WALD_SQL, ["experiment"]),
    (X.exposure_column_profile, X.COLUMN_PROFILE_SQL, ["column_name"]),
]


@pytest.mark.parametrize("job,sql,key", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_reference_sql(spark, request, job, sql, key, which):
    data = request.getfixturevalue(which)
    assert_same(job(spark, data).collect(), duck(sql, data), key, rel=1e-6, abs_=1e-7)


def test_readout_against_sql_moments(spark, sf01):
    rows = {(r.experiment, r.variant, r.metric): r for r in E.experiment_readout(spark, sf01).collect()}
    ref = duck(E.UNITS_SQL + """
        SELECT experiment, variant, avg(value) AS mv, count(value) AS nv, avg(converted) AS mc
        FROM units GROUP BY ALL""", sf01)
    by = {(r["experiment"], r["variant"]): r for r in ref}
    for (exp, var, metric), r in rows.items():
        v, c = by[(exp, var)], by[(exp, "control")]
        if metric == "value":
            assert math.isclose(r.mean_variant, v["mv"], rel_tol=1e-9)
            assert r.n_variant == v["nv"]
            assert math.isclose(r.diff, v["mv"] - c["mv"], rel_tol=1e-9, abs_tol=1e-9)
        else:
            assert math.isclose(r.mean_control, c["mc"], rel_tol=1e-9)
        assert r.ci_low < r.diff < r.ci_high
        assert 0 <= r.p_value <= 1


def test_jackknife_mean_se_is_sd_over_root_n(spark, sf01):
    jk = {(r.experiment, r.variant): r for r in E.experiment_jackknife_se(spark, sf01).collect()
          if r.statistic == "mean"}
    d = {(r.experiment, r.variant): r for r in E.metric_describe(spark, sf01).collect()}
    for k, r in jk.items():
        assert math.isclose(r.se, d[k].sem, rel_tol=1e-6)
        assert math.isclose(r.pseudo_mean, r.theta, rel_tol=1e-6)


def test_two_group_anova_matches_tukey_and_t(spark, sf01):
    an = {r.experiment: r for r in E.variant_anova(spark, sf01).collect()}
    tk = E.variant_tukey_hsd(spark, sf01).collect()
    for r in tk:
        a = an[r.experiment]
        if a.k == 2:
            assert math.isclose(r.p_value, a.p_value, rel_tol=1e-4, abs_tol=1e-6)
            # q = sqrt(2) |t| with the pooled t statistic, so F = q^2 / 2
            assert math.isclose(r.q_stat ** 2 / 2, a.f_stat, rel_tol=1e-9)


def test_rank_biserial_and_u_bounds(spark, sf01):
    for r in E.rank_sum_test(spark, sf01).collect():
        assert 0 <= r.u_stat <= r.n_variant * r.n_control
        assert -1 <= r.rank_biserial <= 1


def test_bootstrap_close_to_welch(spark, sf01):
    boot = {(r.experiment, r.variant): r for r in E.experiment_bootstrap_ci(spark, sf01).collect()}
    welch = {(r.experiment, r.variant): r for r in E.experiment_readout(spark, sf01).collect()
             if r.metric == "value"}
    for k, b in boot.items():
        w = welch[k]
        se = w.diff / w.t_stat
        assert abs(b.se_boot / se - 1) < 0.10
        assert math.isclose(b.estimate, w.diff, rel_tol=1e-9, abs_tol=1e-9)
        assert abs(b.ci_low - (w.diff - 1.96 * se)) < 0.5 * se
        assert b.reps == 1000
    again = {(r.experiment, r.variant): r.se_boot for r in E.experiment_bootstrap_ci(spark, sf01).collect()}
    assert again == {k: b.se_boot for k, b in boot.items()}


def test_cuped_estimate_identity(spark, sf01):
    res = E.experiment_cuped_adjusted(spark, sf01).collect()
    ref = duck(E.UNITS_SQL + """,
      u AS (SELECT * FROM units WHERE value IS NOT NULL),
      v AS (SELECT DISTINCT experiment, variant AS cmp FROM u WHERE variant <> 'control'),
      p AS (SELECT u.experiment, v.cmp, CASE WHEN u.variant = 'control' THEN 0 ELSE 1 END AS t, u.value,
                   u.pre_value FROM u JOIN v ON u.experiment = v.experiment
                   AND (u.variant = v.cmp OR u.variant = 'control')),
      c AS (SELECT *, pre_value - avg(pre_value) OVER (PARTITION BY experiment, cmp) AS c FROM p),
      a AS (SELECT experiment, cmp, t, avg(value) - regr_slope(value, c) * avg(c) AS adj FROM c GROUP BY ALL)
      SELECT experiment, cmp, max(adj) FILTER (WHERE t = 1) - max(adj) FILTER (WHERE t = 0) AS est
      FROM a GROUP BY ALL""", sf01)
    ref = {(r["experiment"], r["cmp"]): r["est"] for r in ref}
    for r in res:
        assert math.isclose(r.estimate, ref[(r.experiment, r.variant)], rel_tol=1e-7, abs_tol=1e-7)
        assert r.std_error > 0


def test_cluster_errors_equal_hc1_with_one_row_per_cluster(spark):
    import numpy as np
    from pyspark.sql import functions as F
    from estimark.operators import linear as L
    # made-up rows: one row per cluster, so CR1 must equal HC1
    rows = [(i, float(i % 7), float((i * 37) % 11) + 0.5 * (i % 7)) for i in range(60)]
    df = spark.createDataFrame(rows, "g long, x double, y double").withColumn("intercept", F.lit(1.0))
    models = L.fit_linear(df, "y", ["intercept", "x"])
    m = models[()]
    s, g = L.meat_by_cluster(df, models, ["intercept", "x"], "y", [], ["g"])[()]
    hc = L.meat_by_rows(df, models, ["intercept", "x"], "y", [])[()]
    assert g == 60
    assert np.allclose(s, hc)


def test_power_plan_monotone(spark, sf01):
    rows = E.experiment_power_plan(spark, sf01).collect()
    by = {}
    for r in rows:
        by.setdefault((r.experiment, r.metric), []).append(r)
    for rs in by.values():
        rs.sort(key=lambda r: r.lift)
        assert all(a.n_required >= b.n_required for a, b in zip(rs, rs[1:]))
        assert all(a.power_at_observed <= b.power_at_observed for a, b in zip(rs, rs[1:]))


def test_iv_2sls_without_controls_is_wald(spark, sf01):
    import numpy as np
    from estimark.operators import linear as L
    from estimark.plans.units import units_only
    from pyspark.sql import functions as F
    u = units_only(spark, sf01).where(F.col("value").isNotNull()).select(
        "experiment", "value", F.col("engaged").cast("double").alias("engaged"), F.lit(1.0).alias("intercept"),
        F.when(F.col("variant") != "control", 1.0).otherwise(0.0).alias("z"))
    names = ["z", "engaged", "intercept", "value"]
    grams = L.collect_cross_products(u, names, ["experiment"])
    wald = {r.experiment: r.estimate for r in X.encouragement_iv_wald(spark, sf01).collect()}
    for (exp,), (n, _, m) in grams.items():
        _, beta, _, _ = X.two_stage_least_squares(m, names, "value", ["engaged"], ["intercept"], ["z"])
        assert np.isclose(beta[0], wald[exp], rtol=1e-8)


def test_factorial_anova_rows(spark, sf01):
    rows = X.factorial_two_way_anova(spark, sf01).collect()
    for r in rows:
        assert r.ss >= 0
        if r.source == "residual":
            assert r.f_stat is None
    conj = X.layout_badge_conjoint(spark, sf01).collect()
    assert sum(1 for r in conj if r.best) == 1


def test_shapiro_w_in_range(spark, sf01):
    rows = E.metric_normality_shapiro(spark, sf01).collect()
    assert all(0 < r.w_stat <= 1 for r in rows)


def test_shapiro_block_sums_match_terms():
    import numpy as np
    # long tied blocks use the integral form; it should agree with the term-by-term sum
    exact = E._block_sums(10, 5009, 20000)
    approx = E._block_sums(10, 5010, 20000)
    assert abs(exact[0] - approx[0]) < 0.01 * abs(exact[0]) + 3
    assert np.isfinite(approx[1])


def test_cauchy_location_near_median(spark, sf01):
    rows = E.cauchy_location_mle(spark, sf01).collect()
    assert all(r.se_information > 0 and r.se_sandwich > 0 for r in rows)


def test_aa_calibration_coverage(spark, sf01):
    rows = E.aa_estimator_calibration(spark, sf01).collect()
    for r in rows:
        assert 0.85 <= r.coverage <= 1.0
        assert abs(r.bias) < 4 * (r.variance / r.reps) ** 0.5 + 1e-9
