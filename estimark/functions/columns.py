"""Column-expression helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(2 ** 53)


def uniform(*keys: Column | str, salt: str = "") -> Column:
    """Deterministic uniform in [0, 1) from a hash of the key columns and a salt.

    The same keys give the same value under any partitioning or re-execution,
    which is what makes samples, folds and bootstrap weights reproducible and
    safe when tasks are retried.
    """
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.xxhash64(*cols, F.lit(salt))
    return (F.abs(h) % F.lit(2 ** 53)).cast("double") / F.lit(_TWO_53)


def poisson1(u: Column) -> Column:
    """Poisson(1) draw by inverting its CDF at the uniform ``u``."""
    import math
    cdf, acc, term = [], 0.0, math.exp(-1.0)
    for k in range(0, 12):
        acc += term
        cdf.append(acc)
        term /= (k + 1)
    expr = F.lit(12)
    for k in reversed(range(12)):
        expr = F.when(u < F.lit(cdf[k]), F.lit(k)).otherwise(expr)
    return expr


def sigmoid(z: Column) -> Column:
    """Logistic function, written to avoid overflow for large |z|."""
    return F.when(z >= 0, 1.0 / (1.0 + F.exp(-z))).otherwise(F.exp(z) / (1.0 + F.exp(z)))


def nan_to_null(c: Column) -> Column:
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)
