import math

import numpy as np
from estimark.plans import races as R
from estimark.sources.tables import read_table
from tests.helpers import assert_same, duck


def test_binned_means_sql(spark, sf01, odd):
    for data in (sf01, odd):
        assert_same(R.close_race_binned_means(spark, data).collect(), duck(R.BINNED_MEANS_SQL, data), ["side", "bin"])


def test_rdd_against_numpy(spark, sf01):
    rows = [r for r in read_table(spark, sf01, "races").collect() if r.vote_next is not None and abs(r.margin) < 10]
    est = []
    for side in (lambda m: m >= 0, lambda m: m < 0):
        sel = [r for r in rows if side(r.margin)]
        x = np.array([[1.0, r.margin] for r in sel])
        y = np.array([r.vote_next for r in sel])
        w = np.array([1 - abs(r.margin) / 10 for r in sel])
        beta = np.linalg.solve(x.T @ (x * w[:, None]), x.T @ (w * y))
        est.append(beta[0])
    got = R.close_race_rdd(spark, sf01).first()
    assert math.isclose(got.estimate, est[0] - est[1], rel_tol=1e-9)
