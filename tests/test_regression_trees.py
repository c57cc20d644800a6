"""Regression trees on merged cells against trees grown row by row."""

import random

import numpy as np
import pytest

from estimark.operators import regression_trees as R
from estimark.plans import learners


@pytest.fixture(scope="module")
def rows(spark):
    draw = random.Random(5)
    found = [(float(draw.randrange(9)), float(draw.randrange(4)), i % 3, draw.randrange(2)) for i in range(700)]
    found = [(a, b, fold, group, 3 * a * (b > 1) + 5 * group + draw.random()) for a, b, fold, group in found]
    return R.with_bins(spark.createDataFrame(found, "a double, b double, fold long, group int, y double"), ["a", "b"], []).cache()


def plain_tree(x, y, depth):
    """Means of the leaves of the tree that lowers the squared error most at each split."""
    best = (1e-9, None)
    for f in range(x.shape[1]) if depth else ():
        for cut in range(x[:, f].max()):
            left = x[:, f] <= cut
            if left.any() and not left.all():
                gain = y[left].sum() ** 2 / left.sum() + y[~left].sum() ** 2 / (~left).sum() - y.sum() ** 2 / len(y)
                best = max(best, (gain, left), key=lambda b: b[0])
    if best[1] is None:
        return np.full(len(y), y.mean())
    out = np.zeros(len(y))
    for side in (best[1], ~best[1]):
        out[side] = plain_tree(x[side], y[side], depth - 1)
    return out


def boosted(x, y, rounds):
    total = plain_tree(x, y, 2)
    for _ in range(rounds - 1):
        total = total + 0.4 * plain_tree(x, y - total, 2)
    return total


def test_forests_equal_trees_grown_row_by_row(rows):
    data = np.array(rows.select("bin0", "bin1", "fold", "group", "y").collect())
    x, fold, group, y = data[:, :2].astype(int), data[:, 2], data[:, 3], data[:, 4]
    cells = R.regression_cells(rows, 2, ["y"])
    one, all_rows = R.fit_regressions(cells, [R.Regression(2, 0.4, 1, group=0, columns=(0, 1)), R.Regression(2, 0.4, 9, columns=(0, 1))], 4)
    own = (fold != 1) & (group == 0)
    assert np.allclose(one.margin(x[own]), boosted(x[own], y[own], 4), atol=1e-6)
    assert np.allclose(all_rows.margin(x), boosted(x, y, 4), atol=1e-6)
    rest, = R.fit_regressions(cells, [R.Regression(2, 0.4, 9, group=1, columns=(0, 1), start=one)], 3)
    own = group == 1
    assert np.allclose(rest.margin(x[own]), boosted(x[own], y[own] - one.margin(x[own]), 3), atol=1e-6)


def test_a_fold_without_other_rows_is_an_error(rows):
    cells = R.regression_cells(rows.where("fold = 1"), 2, ["y"])
    with pytest.raises(ValueError):
        R.fit_regressions(cells, [R.Regression(2, 0.4, 1, columns=(0, 1))], 2)


def test_folds_and_arms_share_their_passes(spark, sf001, monkeypatch):
    """The number of passes must not grow with folds, arms or experiments, as each is a job of its own."""
    passes = []
    monkeypatch.setattr(R, "_total", lambda parts, total=R._total: passes.append(1) or total(parts))
    for job, fits in ((learners.program_person_effects, 2), (learners.program_double_ml_effect, 1),
                      (learners.experiment_ml_adjusted_effect, 1)):
        passes.clear()
        job(spark, sf001)
        assert len(passes) == fits * (1 + learners.TREES * learners.DEPTH)
