"""Conformal intervals against fits and rankings done one by one."""

import datetime
import math

import numpy as np

from estimark.plans import left_out
from estimark.plans.earnings import TERMS, earnings_design


def test_cross_conformal_ends_equal_a_full_ranking(spark, sf001, odd, tmp_path):
    for data in (sf001, odd):
        rows = earnings_design(spark, data).collect()
        fold = lambda r: -1 if r["person_id"] % 5 == 0 else r["person_id"] % 25 // 5
        x, y, k = (np.array(v, float) for v in ([[r[t] for t in TERMS] for r in rows], [r["re78"] for r in rows],
                                                [fold(r) for r in rows]))
        train = k >= 0
        beta = {f: np.linalg.lstsq(x[train & (k != f)], y[train & (k != f)], rcond=None)[0] for f in set(k[train])}
        own = np.array([beta[f] for f in k[train]])
        miss = np.abs(y[train] - (x[train] * own).sum(axis=1))
        n = train.sum()
        found = {r["person_id"]: r for r in left_out.earnings_cross_conformal_intervals(spark, data).collect()}
        assert len(found) == (~train).sum()
        for i in np.flatnonzero(~train):
            low, high = np.sort(own @ x[i] - miss), np.sort(own @ x[i] + miss)
            got = found[rows[i]["person_id"]]
            assert math.isclose(got["low"], low[(n + 1) // 40 - 1], rel_tol=1e-7, abs_tol=1e-5)
            assert math.isclose(got["high"], high[-(-39 * (n + 1) // 40) - 1], rel_tol=1e-7, abs_tol=1e-5)
            assert got["covered"] == (got["low"] <= y[i] <= got["high"])
    report = left_out.run_earnings_cross_conformal_intervals(spark, sf001, str(tmp_path))
    assert 0.85 < report["coverage"] <= 1


def test_ranks_among_shifted_values():
    draw = np.random.default_rng(1)
    for _ in range(50):
        values = [np.unique(draw.integers(0, 30, draw.integers(1, 20)).astype(float)) for _ in range(3)]
        counts = [draw.integers(1, 4, len(v)) for v in values]
        shifts = draw.normal(size=(4, 3))
        every = np.sort(np.concatenate([shifts[:, [k]] + np.repeat(v, c) for k, (v, c) in enumerate(zip(values, counts))], axis=1))
        for rank in (1, every.shape[1] // 2 + 1, every.shape[1]):
            assert np.allclose(left_out.rank_among_shifted(shifts, values, counts, np.zeros(3), rank), every[:, rank - 1])
