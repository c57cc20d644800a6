"""Least squares from aggregated cross-products, with classical, HC, cluster and HAC errors.

The row-scale work is one ``groupBy(by).agg`` of weighted cross-products
(the Gram matrix of ``[x..., y]``).  Partial aggregation runs map-side, so a
hot group costs no more than a cold one.  The k x k solve happens on the
driver per group: the number of groups is the number of models requested
(experiments, horizons, taus), never a data-sized quantity.  Sandwich
estimators need a second pass: coefficients go back to the rows as a small
broadcast table (one row per fitted group, size known on the driver) and
residual-weighted cross-products are aggregated the same way.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from typing import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estimark.functions import dist


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def cross_product_aggs(cols: Sequence[str], weight: str | None = None) -> list[Column]:
    """Aggregates for the weighted cross-product matrix of ``cols`` (upper triangle)."""
    w = _c(weight) if weight else F.lit(1.0)
    aggs = [F.count(F.lit(1)).alias("__n"), F.sum(w).alias("__sw")]
    for i, a in enumerate(cols):
        for j in range(i, len(cols)):
            b = cols[j]
            aggs.append(F.sum(w * _c(a) * _c(b)).alias(f"__g{i}_{j}"))
    return aggs


def matrix_from_row(row: dict, p: int) -> np.ndarray:
    m = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            v = row[f"__g{i}_{j}"]
            v = 0.0 if v is None else float(v)
            m[i, j] = m[j, i] = v
    return m


def collect_cross_products(df: DataFrame, cols: Sequence[str], by: Sequence[str] = (),
                           weight: str | None = None) -> dict[tuple, tuple[int, float, np.ndarray]]:
    """One pass: ``{group key: (rows, weight sum, cross-product matrix)}``."""
    grouped = df.groupBy(*[_c(b) for b in by]) if by else df.groupBy()
    rows = grouped.agg(*cross_product_aggs(cols, weight)).collect()
    out = {}
    for r in rows:
        d = r.asDict()
        key = tuple(d[b] for b in by)
        if d["__n"] == 0:
            continue
        out[key] = (int(d["__n"]), float(d["__sw"] or 0.0), matrix_from_row(d, len(cols)))
    return out


def safe_inverse(a: np.ndarray) -> tuple[np.ndarray, bool]:
    """Inverse after equilibration; falls back to the pseudo-inverse when singular."""
    d = np.sqrt(np.clip(np.diag(a), 1e-300, None))
    scaled = a / np.outer(d, d)
    try:
        if np.linalg.cond(scaled) > 1e13:
            raise np.linalg.LinAlgError
        inv = np.linalg.inv(scaled)
        ok = True
    except np.linalg.LinAlgError:
        inv = np.linalg.pinv(scaled, rcond=1e-12)
        ok = False
    return inv / np.outer(d, d), ok


@dataclass
class LinearModel:
    """A fitted least-squares model for one group."""

    key: tuple
    terms: list[str]
    beta: np.ndarray
    xtx_inv: np.ndarray
    xtx: np.ndarray
    n: int
    sw: float
    sse: float
    yty: float
    ysum: float
    full_rank: bool
    extra: dict = field(default_factory=dict)

    @property
    def k(self) -> int:
        return len(self.terms)

    @property
    def df_resid(self) -> int:
        return self.n - self.k

    @property
    def sigma2(self) -> float:
        return self.sse / self.df_resid if self.df_resid > 0 else math.nan

    def classical_vcov(self) -> np.ndarray:
        return self.sigma2 * self.xtx_inv


def fit_from_matrix(key: tuple, terms: list[str], n: int, sw: float, m: np.ndarray,
                    penalty: np.ndarray | None = None) -> LinearModel:
    k = len(terms)
    xtx = m[:k, :k]
    xty = m[:k, k]
    yty = m[k, k]
    a = xtx + (penalty if penalty is not None else 0.0)
    inv, ok = safe_inverse(a)
    beta = inv @ xty
    sse = float(yty - 2 * beta @ xty + beta @ xtx @ beta)
    return LinearModel(key, list(terms), beta, inv, xtx, n, sw, max(sse, 0.0), float(yty),
                       float("nan"), ok)


def complete_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    cond = None
    for c in cols:
        e = _c(c).isNotNull() & ~F.isnan(_c(c).cast("double"))
        cond = e if cond is None else cond & e
    return df.where(cond) if cond is not None else df


def fit_linear(df: DataFrame, y: str, x: Sequence[str], by: Sequence[str] = (),
               weight: str | None = None) -> dict[tuple, LinearModel]:
    """Least squares of ``y`` on ``x`` (include an ``intercept`` column yourself) per group.

    Rows with a null or NaN in ``y``, ``x`` or ``weight`` are dropped (listwise).
    """
    used = complete_rows(df, list(x) + [y] + ([weight] if weight else []))
    cols = list(x) + [y]
    grams = collect_cross_products(used, cols, by, weight)
    return {key: fit_from_matrix(key, list(x), n, sw, m) for key, (n, sw, m) in grams.items()}


def with_intercept(df: DataFrame, name: str = "intercept") -> DataFrame:
    return df.withColumn(name, F.lit(1.0))


# ----------------------------------------------------------------------------- second pass
def attach_coefficients(df: DataFrame, models: dict[tuple, LinearModel], by: Sequence[str],
                        with_inverse: bool = False) -> DataFrame:
    """Put each group's coefficients (and optionally (X'X)^-1) on its rows.

    With no grouping the values are literals; otherwise a broadcast join with
    a table holding one row per fitted group.
    """
    any_model = next(iter(models.values()))
    k = any_model.k
    if not by:
        m = any_model
        cols = [F.lit(float(m.beta[i])).alias(f"__b{i}") for i in range(k)]
        if with_inverse:
            cols += [F.lit(float(m.xtx_inv[i, j])).alias(f"__a{i}_{j}")
                     for i in range(k) for j in range(k)]
        return df.select("*", *cols)
    spark = df.sparkSession
    rows = []
    for key, m in models.items():
        vals = list(key) + [float(v) for v in m.beta]
        if with_inverse:
            vals += [float(m.xtx_inv[i, j]) for i in range(k) for j in range(k)]
        rows.append(tuple(vals))
    names = list(by) + [f"__b{i}" for i in range(k)]
    if with_inverse:
        names += [f"__a{i}_{j}" for i in range(k) for j in range(k)]
    key_types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    schema = ", ".join([f"`{b}` {key_types[b]}" for b in by] + [f"`{n}` double" for n in names[len(by):]])
    coef = spark.createDataFrame(rows, schema)
    return df.join(F.broadcast(coef), list(by), "inner")


def residual_col(x: Sequence[str], y: str) -> Column:
    fitted = sum((_c(f"__b{i}") * _c(c) for i, c in enumerate(x)), F.lit(0.0))
    return _c(y) - fitted


def fitted_col(x: Sequence[str]) -> Column:
    return sum((_c(f"__b{i}") * _c(c) for i, c in enumerate(x)), F.lit(0.0))


def leverage_col(x: Sequence[str], weight: str | None = None) -> Column:
    k = len(x)
    terms = []
    for i in range(k):
        for j in range(k):
            terms.append(_c(x[i]) * _c(f"__a{i}_{j}") * _c(x[j]))
    h = sum(terms, F.lit(0.0))
    return h * _c(weight) if weight else h


def meat_by_rows(df: DataFrame, models: dict[tuple, LinearModel], x: Sequence[str], y: str,
                 by: Sequence[str], row_weight: Column | None = None,
                 obs_weight: str | None = None) -> dict[tuple, np.ndarray]:
    """Sum over rows of ``row_weight * (w e)^2 x x'`` per group (the HC "meat")."""
    used = complete_rows(df, list(x) + [y] + ([obs_weight] if obs_weight else []))
    need_inv = row_weight is not None
    withb = attach_coefficients(used, models, by, with_inverse=need_inv)
    e = residual_col(x, y)
    if obs_weight:
        e = e * _c(obs_weight)
    withb = withb.withColumn("__e", e)
    if row_weight is not None:
        withb = withb.withColumn("__rw", row_weight)
    else:
        withb = withb.withColumn("__rw", F.lit(1.0))
    withb = withb.withColumn("__e2", _c("__e") * _c("__e") * _c("__rw"))
    grams = collect_cross_products(withb, list(x), by, "__e2")
    return {key: m for key, (_, _, m) in grams.items()}


def meat_by_cluster(df: DataFrame, models: dict[tuple, LinearModel], x: Sequence[str], y: str,
                    by: Sequence[str], cluster: Sequence[str],
                    obs_weight: str | None = None) -> dict[tuple, tuple[np.ndarray, int]]:
    """``sum_g s_g s_g'`` with ``s_g`` the summed scores ``x e`` of cluster g, per group.

    Two aggregations: scores per (group, cluster), then their cross-products per
    group.  Both use partial aggregation, so a cluster holding a third of the
    rows is summed map-side before any shuffle.
    """
    used = complete_rows(df, list(x) + [y] + ([obs_weight] if obs_weight else []))
    withb = attach_coefficients(used, models, by)
    e = residual_col(x, y)
    if obs_weight:
        e = e * _c(obs_weight)
    withb = withb.withColumn("__e", e)
    scores = withb.groupBy(*[_c(c) for c in list(by) + list(cluster)]).agg(
        *[F.sum(_c(c) * _c("__e")).alias(f"__s{i}") for i, c in enumerate(x)])
    grams = collect_cross_products(scores, [f"__s{i}" for i in range(len(x))], by)
    return {key: (m, n) for key, (n, _, m) in grams.items()}


def sandwich(bread: np.ndarray, meat: np.ndarray) -> np.ndarray:
    return bread @ meat @ bread


def coef_table(model: LinearModel, vcov: np.ndarray, df_resid: float | None,
               level: float = 0.95) -> list[dict]:
    """Rows of estimate, std_error, statistic, p-value and interval per term.

    ``df_resid=None`` uses the normal distribution.
    """
    out = []
    q = dist.norm_ppf(0.5 + level / 2) if df_resid is None else dist.t_ppf(0.5 + level / 2, df_resid)
    for i, term in enumerate(model.terms):
        est = float(model.beta[i])
        var = float(vcov[i, i])
        se = math.sqrt(var) if var >= 0 else math.nan
        stat = est / se if se and se > 0 else math.nan
        if df_resid is None:
            p = 2 * dist.norm_sf(abs(stat)) if not math.isnan(stat) else math.nan
        else:
            p = dist.t_two_sided_p(stat, df_resid)
        out.append(dict(term=term, estimate=est, std_error=se, t_stat=stat, p_value=p,
                        ci_low=est - q * se, ci_high=est + q * se))
    return out


def nan_to_none(v):
    if v is None:
        return None
    if isinstance(v, float) and (math.isnan(v) or math.isinf(v)):
        return None
    return v


def batch_sum(df: DataFrame, cols: Sequence[str], fn) -> np.ndarray:
    """Sum over Arrow batches of ``fn(X)``, X the batch's rows of ``cols`` as a float matrix.

    ``fn`` returns a 1-D array of fixed length (gradients, flattened matrices,
    losses).  Each task adds up its own batches, Spark adds the tasks' sums, and
    the driver receives one number per position whatever the number of rows.
    Rows with a NaN or null in ``cols`` are skipped; without any other row the
    result is None.  This is the pass used by iterative fits, where the state
    changes every round.
    """
    import pandas as pd

    cols = list(cols)

    def run(batches):
        total = None
        for pdf in batches:
            x = pdf.to_numpy(dtype="float64")
            x = x[~np.isnan(x).any(axis=1)]
            if len(x):
                part = np.asarray(fn(x), dtype="float64")
                total = part if total is None else total + part
        if total is not None:
            yield pd.DataFrame({"__s": [total.tolist()]})

    parts = df.select(*[F.col(f"`{c}`").cast("double").alias(f"__c{i}") for i, c in enumerate(cols)]) \
        .mapInPandas(run, "__s array<double>")
    total = sorted(parts.select(F.posexplode("__s").alias("i", "v")).groupBy("i").agg(F.sum("v")).collect())
    return np.array([v for _, v in total]) if total else None
