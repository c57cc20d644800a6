from itertools import product

import numpy as np
import pytest

from estimark.plans import assortment as A

ITEMS = "key int, item long, value long, weight long"


def _best(items, capacity):
    fits = [sum(v for take, (v, w) in zip(t, items) if take) for t in product((0, 1), repeat=len(items))
            if sum(w for take, (v, w) in zip(t, items) if take) <= capacity]
    return max(fits)


def test_selection_equals_enumeration(spark):
    rng = np.random.default_rng(4)
    groups = {k: [(int(v), int(w)) for v, w in zip(rng.integers(0, 40, 11), rng.integers(0, 15, 11))] for k in range(12)}
    groups[12] = [(5, 5)] * 9               # ties throughout
    groups[13] = [(7, 50), (0, 1), (3, 0)]  # too heavy, worthless, weightless
    groups[14] = [(2, 1), (3, 2)]           # all fit
    capacity = {k: int(rng.integers(0, 60)) for k in range(12)} | {12: 23, 13: 10, 14: 3}
    items = spark.createDataFrame([(k, i, *x) for k, part in groups.items() for i, x in enumerate(part)], ITEMS)
    rows = A.best_selection(items, spark.createDataFrame(list(capacity.items()), "key int, capacity long")).collect()
    assert len(rows) == sum(map(len, groups.values()))
    for key, part in groups.items():
        chosen = [r for r in rows if r.key == key and r.chosen]
        assert sum(r.weight for r in chosen) <= capacity[key]
        assert sum(r.value for r in chosen) == _best(part, capacity[key]), key


def test_selection_of_many_items_equals_one_table(spark):
    rng = np.random.default_rng(5)
    value, weight = rng.integers(1, 5000, 3000), rng.integers(1, 60, 3000)
    items = spark.createDataFrame([(1, i, int(v), int(w)) for i, (v, w) in enumerate(zip(value, weight))], ITEMS)
    rows = A.best_selection(items, spark.createDataFrame([(1, 20000)], "key int, capacity long")).where("chosen").collect()
    best = np.zeros(20001, int)
    for v, w in zip(value, weight):
        best[w:] = np.maximum(best[w:], best[:-w] + v)
    assert sum(r.weight for r in rows) <= 20000 and sum(r.value for r in rows) == best[-1]


def test_selection_of_nothing(spark):
    assert A.best_selection(spark.createDataFrame([], ITEMS),
                            spark.createDataFrame([], "key int, capacity long")).count() == 0


def test_shelves_hold_what_is_chosen(spark, sf001, odd):
    for data in (sf001, odd):
        rows = A.budget_selection(spark, data).collect()
        for store in {r.store_id for r in rows}:
            own = [r for r in rows if r.store_id == store]
            assert sum(r.weight for r in own if r.chosen) <= own[0].capacity == sum(r.weight for r in own) // 2


def _assert_optimal(returns, weights):
    """The conditions of the optimum: no asset with a price below that of the assets held."""
    mean = returns.mean(axis=0)
    cov = np.cov(returns, rowvar=False)
    scale = np.trace(cov) / len(mean)
    assert weights.min() >= 0 and weights.sum() == pytest.approx(1) and weights @ mean == pytest.approx(mean.mean())
    slope, held = cov @ weights / scale, weights > 1e-9
    prices = np.linalg.lstsq(np.column_stack([np.ones(held.sum()), mean[held]]), slope[held], rcond=None)[0]
    rest = slope - np.column_stack([np.ones(len(mean)), mean]) @ prices
    assert np.abs(rest[held]).max() < 1e-6 and rest.min() > -1e-6


def test_weights_are_optimal(spark):
    rng = np.random.default_rng(6)
    tables = {1: rng.normal(0.02, 0.1, (24, 8)), 2: rng.normal(0.01, 0.2, (12, 150)), 3: rng.normal(0, 1, (5, 2))}
    tables[1][:, 3] = tables[1][:, 2]  # equal items
    series = spark.createDataFrame([(k, i, x.tolist()) for k, t in tables.items() for i, x in enumerate(t.T)],
                                   "key int, item long, returns array<double>")
    rows = A.min_variance_weights(series, added=5).orderBy("key", "item").collect()
    for key, returns in tables.items():
        _assert_optimal(returns, np.array([r.weight for r in rows if r.key == key]))


def test_store_weights_are_optimal(spark, sf01):
    series = {(r.key, r.item): r.returns for r in A.monthly_growth(spark, sf01).collect()}
    rows = A.store_min_variance_weights(spark, sf01).collect()
    assert len(rows) == len(series) > 0
    for store in {r.store_id for r in rows}:
        own = [r for r in rows if r.store_id == store]
        if len(own) > 1:
            _assert_optimal(np.array([series[store, r.item_id] for r in own]).T, np.array([r.weight for r in own]))
