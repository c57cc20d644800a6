import itertools
import math

import numpy as np
from estimark.plans import exposure_models as X


def brute_lot_cost(dem, setup=100.0, unit=1.0, hold=0.5):
    best = math.inf
    n = len(dem)
    for pattern in itertools.product([0, 1], repeat=n):
        if dem[0] > 0 and not pattern[0]:
            continue
        orders = np.zeros(n)
        last = None
        for t in range(n):
            if pattern[t]:
                last = t
            if last is None:
                if dem[t] > 0:
                    break
                continue
            orders[last] += dem[t]
        else:
            stock = np.cumsum(orders - dem)
            if (stock < 0).any():
                continue
            cost = sum(setup for t in range(n) if orders[t] > 0) + unit * orders.sum() + hold * stock.sum()
            best = min(best, cost)
    return best


def test_dml_with_one_fold_pattern_is_finite(spark, sf01):
    rows = X.encouragement_iv_double_ml(spark, sf01).collect()
    assert all(r.std_error > 0 and math.isfinite(r.estimate) for r in rows)
