import math

import numpy as np

from estimark.plans import survival as S


def _rows(spark, data):
    return S.accounts(spark, data).where("score IS NOT NULL").select(
        "tenure_days", "churned", "score", "arm").collect()


def test_concordance_brute_force(spark, sf001, odd):
    for data in (sf001, odd):
        rows = _rows(spark, data)
        t = np.array([r.tenure_days for r in rows])
        e = np.array([r.churned for r in rows], dtype=bool)
        risk = np.array([100 - r.score for r in rows])
        comp = (e[:, None] & (t[:, None] < t[None, :]))
        conc = comp & (risk[:, None] > risk[None, :])
        ties = comp & (risk[:, None] == risk[None, :])
        got = S.churn_concordance(spark, data).first()
        assert got.n_comparable == comp.sum()
        assert got.n_concordant == conc.sum()
        assert got.n_risk_ties == ties.sum()


def test_kaplan_meier_brute_force(spark, sf001):
    rows = S.accounts(spark, sf001).select("arm", "tenure_days", "churned").collect()
    got = {(r.arm, r.t): r for r in S.churn_kaplan_meier(spark, sf001).collect()}
    for arm in (0, 1):
        t = np.array([r.tenure_days for r in rows if r.arm == arm])
        e = np.array([r.churned for r in rows if r.arm == arm], dtype=bool)
        s = 1.0
        for tt in sorted(set(t[e])):
            n = (t >= tt).sum()
            d = (e & (t == tt)).sum()
            s *= 1 - d / n
            g = got[(arm, float(tt))]
            assert g.n_at_risk == n and g.n_events == d
            assert math.isclose(g.survival, s, rel_tol=1e-9)
            assert math.isclose(g.naive_all, 1 - (e & (t <= tt)).sum() / len(t), rel_tol=1e-9)


def test_auc_equals_mann_whitney(spark, sf01):
    rows = _rows(spark, sf01)
    y = np.array([r.churned for r in rows], dtype=bool)
    risk = np.array([100 - r.score for r in rows])
    pos, neg = risk[y], risk[~y]
    wins = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
    got = S.churn_score_summary(spark, sf01).first()
    assert math.isclose(got.auc, wins / (len(pos) * len(neg)), rel_tol=1e-9)


def test_cox_survival_monotone(spark, sf001):
    rows = S.churn_cox_survival(spark, sf001).collect()
    by = {}
    for r in rows:
        by.setdefault((r.plan, r.arm), []).append((r.t, r.survival))
    for v in by.values():
        v.sort()
        assert all(a[1] >= b[1] for a, b in zip(v, v[1:]))


def test_cox_invariant_to_tenure_shift(spark, sf001):
    from pyspark.sql import functions as F
    d = S.cox_design(spark, sf001)
    b1, _, d1 = S.fit_cox(d, S.COX_TERMS)
    b2, _, d2 = S.fit_cox(d.withColumn("t", F.col("t") + 17.0), S.COX_TERMS)
    assert np.allclose(b1, b2, rtol=1e-8, atol=1e-10)


def test_classification_report_sql(spark, sf01, odd):
    from tests.helpers import assert_same, duck
    for data in (sf01, odd):
        assert_same(S.churn_classification_report(spark, data).collect(),
                    duck(S.CLASSIFICATION_REPORT_SQL, data), ["class"], rel=1e-9)
