"""Standard errors against dense textbook formulas."""

import math

import numpy as np

from estimark.plans import races
from estimark.sources.tables import read_table


def test_jump_errors_use_the_nearest_margins(spark, sf01):
    rows = [r for r in read_table(spark, sf01, "races").collect() if r["vote_next"] is not None and abs(r["margin"]) < 10]
    for p in (1, 2):
        total = 0.0
        for right in (True, False):
            own = [r for r in rows if (r["margin"] >= 0) == right]
            m, y, ids = (np.array([r[c] for r in own]) for c in ("margin", "vote_next", "race_id"))
            x, w = np.vander(m, p + 1, increasing=True), 1 - np.abs(m) / 10
            spread = []
            for i in range(len(own)):
                apart = np.abs(m - m[i])
                apart[i] = np.inf
                spread.append(0.75 * (y[i] - y[np.lexsort((ids, apart))[:3]].mean()) ** 2)
            inverse = np.linalg.inv(x.T @ (x * w[:, None]))
            total += (inverse @ (x.T @ (x * (w * w * spread)[:, None])) @ inverse)[0, 0]
        got = {r["p"]: r["std_error"] for r in races.close_race_rdd(spark, sf01, degrees=(1, 2)).collect()}
        assert math.isclose(got[p], math.sqrt(total), rel_tol=1e-6)
