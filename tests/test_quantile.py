"""Quantile regression against the optimum found by trying every exact fit through k rows."""

import itertools

import numpy as np
import pytest

from estimark.operators.quantile import fit_quantiles
from estimark.plans.earnings import earnings_quantile_conformal_intervals, interval_coverage


def _check_loss(x, y, beta, tau):
    u = y - x @ beta
    return float(np.sum(u * (tau - (u < 0))))


@pytest.mark.parametrize("near_rows", [20_000, 12])
def test_check_loss_is_minimal(spark, near_rows):
    """Rows made up for the test; a third of the outcomes are exactly zero."""
    rng = np.random.default_rng(5)
    x = np.c_[np.ones(40), rng.integers(0, 2, 40), rng.normal(50, 9, 40)]
    y = np.maximum(0, x @ [-40.0, 4.0, 0.9] + rng.normal(0, 9, 40)).round(1)
    df = spark.createDataFrame(np.c_[x, y].tolist(), "a double, b double, c double, y double").cache()
    fits = fit_quantiles(df, "y", ["a", "b", "c"], (0.25, 0.75), near_rows=near_rows)
    vertices = [np.linalg.solve(x[list(i)], y[list(i)]) for i in itertools.combinations(range(40), 3)
                if abs(np.linalg.det(x[list(i)])) > 1e-9]
    for tau, (beta, objective) in fits.items():
        best = min(_check_loss(x, y, b, tau) for b in vertices)
        assert objective == pytest.approx(_check_loss(x, y, beta, tau), rel=1e-9)
        assert best * (1 - 1e-9) <= objective <= best * (1 + 1e-7)


def test_conformal_intervals_cover_most_persons(spark, sf01):
    intervals = earnings_quantile_conformal_intervals(spark, sf01)
    summary = interval_coverage(intervals).first()
    assert summary.n == intervals.select("person_id").distinct().count()
    assert summary.coverage >= 0.88
    assert summary.mean_width > 0
