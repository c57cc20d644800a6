import datetime as dt

import numpy as np
import pytest

from estimark.plans import survival as S
from estimark.sources.tables import read_table

THEN = dt.date(2024, 9, 30)


def _plain(rows):
    rows = [r for r in rows if r.tenure_days is not None and r.tenure_days >= 0 and r.plan and r.score is not None
            and r.signup_date and r.signup_date <= THEN]
    age = np.array([(THEN - r.signup_date).days for r in rows], float)
    t, churned = np.array([r.tenure_days for r in rows]), np.array([bool(r.churned) for r in rows])
    x = np.array([[r.arm, r.score, r.plan == "plus", r.plan == "pro"] for r in rows], float)
    known, left = np.minimum(t, age), churned & (t <= age)
    beta = np.zeros(4)
    for _ in range(12):
        risk, slope, bend, jumps = np.exp(x @ beta), np.zeros(4), np.zeros((4, 4)), []
        for s in np.unique(known[left]):
            at, d = known >= s, (left & (known == s)).sum()
            w = risk[at] / risk[at].sum()
            mean = w @ x[at]
            slope += x[left & (known == s)].sum(axis=0) - d * mean
            bend += d * ((x[at] * w[:, None]).T @ x[at] - np.outer(mean, mean))
            jumps.append((s, d / risk[at].sum()))
        beta = beta + np.linalg.solve(bend, slope)
    out = {}
    for i, r in enumerate(rows):
        if t[i] > age[i] and (churned[i] or t[i] >= age[i] + 92):
            gained = sum(h for s, h in jumps if age[i] < s <= age[i] + 92)
            out[r.account_id] = 1 - np.exp(-gained * np.exp(x[i] @ beta)), bool(churned[i] and t[i] <= age[i] + 92)
    return out


def test_forecast_equals_a_plain_fit(spark, sf001, tmp_path):
    expected = _plain(read_table(spark, sf001, "churn_accounts").collect())
    assert S.run_churn_quarter_forecast(spark, sf001, str(tmp_path))["forecasts"] == len(expected) > 0
    for r in spark.read.parquet(str(tmp_path / "forecasts")).collect():
        p, left = expected[r.account_id]
        assert r.p_leave == pytest.approx(p, abs=1e-7) and r.left_by_year_end == left
    tenths = spark.read.parquet(str(tmp_path / "tenths")).collect()
    assert sum(r.n for r in tenths) == len(expected) and sum(r.actual for r in tenths) == sum(left for _, left in expected.values())
    assert sum(r.expected for r in tenths) == pytest.approx(sum(p for p, _ in expected.values()), abs=1e-4)
