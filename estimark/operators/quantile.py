"""Linear quantile regression to the minimum of the check loss, proven by its dual bound.

The check loss of a residual u at quantile tau is ``u * (tau - 1{u < 0})``, or
``(tau - 1/2) * u + |u| / 2``.  Rounding off its corner within ``width`` of zero
gives a smooth function that Newton's method minimises; the width then shrinks
until the corner no longer matters.  The slopes of the rounded losses are a
feasible point of the dual problem wherever the gradient is zero, so the
difference between the check loss and that dual value bounds how far the fit can
be above the minimum.  The fit ends when the bound is met, not after some number
of passes.

A pass over all rows tries a range of step lengths at once and returns k x k
matrices.  As soon as no more than ``near_rows`` rows lie close enough to the fit
for the sign of their residual to be in doubt, the driver settles those alone: all
others enter as one linear term.  Another pass over all rows then checks the bound.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estimark.operators import linear as L

STEPS = np.r_[0.0, 4.0 ** -np.arange(12)]


def losses(x: np.ndarray, y: np.ndarray, tau: float, betas: np.ndarray, width: float) -> np.ndarray:
    """Per row of ``betas``: rounded loss, gap, check loss, downhill gradient and curvature, summed over ``x``."""
    out = []
    for beta in betas:
        u = y - x @ beta
        size = np.abs(u)
        slope = tau - 0.5 + np.clip(u / width, -1, 1) / 2
        near = size < width
        check = (tau - 0.5) * u + size / 2
        rounding = np.where(near, (width - size) ** 2 / (4 * width), 0.0)
        gap = np.where(near, size * (1 - size / width) / 2, 0.0)
        inner = x[near]
        out.append(np.r_[(check + rounding).sum(), gap.sum(), check.sum(), slope @ x,
                         (inner.T @ inner).ravel() / (2 * width)])
    return np.array(out)


class _Fit:
    """State of one quantile's fit: coefficients, direction, rounding width and damping."""

    def __init__(self, beta: np.ndarray, basis: np.ndarray, width: float, n: int):
        self.beta, self.basis, self.width, self.n = beta, basis, width, n
        self.move = np.zeros_like(beta)
        self.damping = 1e-6
        self.done, self.objective = False, np.inf

    def candidates(self) -> np.ndarray:
        return self.beta + STEPS[:, None] * self.move if self.move.any() else self.beta[None, :]

    def advance(self, sums: np.ndarray, tolerance: float) -> None:
        k = len(self.beta)
        best = int(np.argmin(sums[:, 0]))
        if len(sums) > 1:
            self.damping = min(self.damping * 100, 1e6) if best == 0 else max(self.damping / 10, 1e-12)
        self.beta = self.candidates()[best]
        gap, check = sums[best, 1:3]
        gradient = self.basis.T @ sums[best, 3:3 + k] / self.n
        curvature = self.basis.T @ sums[best, 3 + k:].reshape(k, k) @ self.basis / self.n
        flat = np.abs(gradient).max() <= 1e-3 * tolerance ** 0.5
        self.objective = check
        self.done = bool(flat and gap <= tolerance * max(check, 1e-300))
        if flat and not self.done:
            self.width /= 8
            self.move = np.zeros_like(self.beta)
            return
        damped = curvature + np.eye(k) * self.damping * max(np.trace(curvature) / k, 1e-3 / self.width)
        self.move = self.basis @ np.linalg.solve(damped, gradient)


def _basis(xtx: np.ndarray, n: int) -> np.ndarray:
    """Coordinates in which the columns are uncorrelated and of size one; dependent columns are left out."""
    scale = np.sqrt(np.diag(xtx) / n)
    scale[scale == 0] = 1.0
    values, vectors = np.linalg.eigh(xtx / n / np.outer(scale, scale))
    used = values > 1e-12 * values.max()
    basis = np.zeros_like(xtx)
    basis[:, used] = vectors[:, used] / np.sqrt(values[used]) / scale[:, None]
    return basis


def _settle_near_rows(df: DataFrame, cols: list[str], tau: float, fit: _Fit, radius: float,
                      tolerance: float, max_steps: int = 5000) -> _Fit:
    """The fit that is best if every row further than ``radius`` from ``fit`` keeps the sign of its residual."""
    k, beta = len(fit.beta), fit.beta

    def far_sums(a):
        u = a[:, k] - a[:, :k] @ beta
        far = np.abs(u) >= radius
        return (a[far] * np.where(u[far] > 0, tau, tau - 1)[:, None]).sum(axis=0)

    far = L.batch_sum(df, cols, far_sums)
    u = F.col(cols[k]) - sum((F.lit(float(b)) * F.col(c) for b, c in zip(beta, cols)), F.lit(0.0))
    near = df.select(*cols).where(F.abs(u) < radius).toPandas().to_numpy(dtype="float64")
    near = near[~np.isnan(near).any(axis=1)]
    local = _Fit(beta, fit.basis, fit.width, fit.n)
    for _ in range(max_steps):
        tried = local.candidates()
        sums = losses(near[:, :k], near[:, k], tau, tried, local.width)
        linear = far[k] - tried @ far[:k]
        sums[:, 0] += linear
        sums[:, 2] += linear
        sums[:, 3:3 + k] += far[:k]
        local.advance(sums, tolerance)
        if local.done:
            break
    return local


def fit_quantiles(df: DataFrame, outcome: str, terms: Sequence[str], taus: Sequence[float], tolerance: float = 1e-8,
                  near_rows: int = 20_000, max_passes: int = 400) -> dict[float, tuple[np.ndarray, float]]:
    """Coefficients and check loss per quantile, at most ``tolerance`` (relative) above the minimum.

    Cache ``df`` first: it is read once a pass.  ``near_rows`` bounds what the
    driver receives.  A fit that does not reach the bound raises an error instead
    of returning what it has.
    """
    start = L.fit_linear(df, outcome, list(terms))[()]
    k, n, cols = len(terms), int(start.n), [*terms, outcome]
    basis = _basis(start.xtx, n)
    out = {}
    for tau in taus:
        fit = _Fit(np.asarray(start.beta, dtype="float64"), basis, float(np.sqrt(start.sigma2)) or 1.0, n)
        radius = np.inf if n <= near_rows else 0.0
        for _ in range(max_passes):
            if radius:
                local = _settle_near_rows(df, cols, tau, fit, radius, tolerance / 2)
                check = _Fit(local.beta, basis, local.width, n)
                check.advance(_total(df, cols, tau, check), tolerance)
                if check.done or check.objective < fit.objective:
                    fit.beta, fit.objective, fit.done = local.beta, check.objective, check.done
                    fit.move = np.zeros(k)
                if fit.done:
                    break
            width = fit.width
            fit.advance(_total(df, cols, tau, fit), tolerance)
            if fit.done:
                break
            shrunk = fit.width < width
            radius = width if shrunk and _count_near(df, cols, fit.beta, width) <= near_rows else 0.0
        if not fit.done:
            raise RuntimeError(f"quantile regression did not reach its optimum in {max_passes} passes")
        out[tau] = fit.beta, float(fit.objective)
    return out


def _total(df: DataFrame, cols: list[str], tau: float, fit: _Fit) -> np.ndarray:
    """``losses`` of a fit's candidates over all rows."""
    k, tried, width = len(fit.beta), fit.candidates(), fit.width
    return L.batch_sum(df, cols, lambda a: losses(a[:, :k], a[:, k], tau, tried, width).ravel()).reshape(len(tried), -1)


def _count_near(df: DataFrame, cols: list[str], beta: np.ndarray, radius: float) -> float:
    k = len(beta)
    return L.batch_sum(df, cols, lambda a: [np.sum(np.abs(a[:, k] - a[:, :k] @ beta) < radius)])[0]
