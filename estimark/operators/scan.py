"""Ordered scans: running sums, mid-ranks and exact quantiles without one big partition.

A window ordered over a whole group puts that group in a single task, which
fails when one group holds a third of the data.  The scan here works in two
levels: values are first collapsed to distinct values with their counts, then
assigned to order-preserving buckets on a logarithmic grid.  Bucket totals
(a small table) get a running sum per group; inside each bucket a window adds
the local running sum.  Every window therefore covers one bucket of one group.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_OFFSET = 1_000_000.0
_RES = 256.0


def order_bucket(v: Column) -> Column:
    """Monotone bucket id of a double: log2 grid with 1/256 resolution, zero in its own bucket."""
    mag = F.floor(F.log2(F.abs(v)) * F.lit(_RES))
    return (F.when(v > 0, F.lit(_OFFSET) + mag)
            .when(v < 0, -(F.lit(_OFFSET) + mag))
            .otherwise(F.lit(0.0))).cast("long")


def prefix_sums(counts: DataFrame, group_cols: Sequence[str], value_col: str,
                sum_cols: Sequence[str], descending: bool = False) -> DataFrame:
    """Add ``before_<c>``: the sum of ``c`` over rows of the group with a smaller value.

    ``counts`` must hold one row per (group, distinct value); with
    ``descending=True`` "before" means larger values.
    """
    g = list(group_cols)
    v = F.col(value_col)
    keyed = counts.withColumn("__bk", order_bucket(v))
    totals = keyed.groupBy(*g, "__bk").agg(*[F.sum(c).alias(f"__t_{c}") for c in sum_cols])
    order = F.col("__bk").desc() if descending else F.col("__bk").asc()
    wb = (Window.partitionBy(*g) if g else Window.partitionBy(F.lit(0))).orderBy(order) \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*g, "__bk", *[
        F.coalesce(F.sum(f"__t_{c}").over(wb), F.lit(0)).alias(f"__o_{c}") for c in sum_cols])
    vorder = v.desc() if descending else v.asc()
    wv = Window.partitionBy(*g, "__bk").orderBy(vorder).rowsBetween(Window.unboundedPreceding, -1)
    joined = keyed.join(offsets, g + ["__bk"], "inner")
    return joined.select(
        *[c for c in counts.columns],
        *[(F.col(f"__o_{c}") + F.coalesce(F.sum(c).over(wv), F.lit(0))).alias(f"before_{c}")
          for c in sum_cols])


def value_counts(df: DataFrame, group_cols: Sequence[str], value_col: str,
                 extra: dict[str, Column] | None = None) -> DataFrame:
    """Collapse rows to (group, distinct value) with ``n`` and optional extra sums."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for name, expr in (extra or {}).items():
        aggs.append(F.sum(expr).alias(name))
    return df.groupBy(*group_cols, value_col).agg(*aggs)


def midranks(df: DataFrame, group_cols: Sequence[str], value_col: str,
             extra: dict[str, Column] | None = None) -> DataFrame:
    """One row per (group, distinct value): ``n``, extra sums, and the mid-rank of the value."""
    vc = value_counts(df, group_cols, value_col, extra)
    ps = prefix_sums(vc, group_cols, value_col, ["n"])
    return ps.withColumn("midrank", F.col("before_n") + (F.col("n") + 1) / 2.0)


def value_at_rank(df: DataFrame, value_col: str, rank: int) -> float:
    """The value with exactly ``rank`` rows before it in ascending order, equal values counted one by one."""
    return exact_quantiles(df, [], value_col, [rank], ranks=True).first()["q"]


def exact_quantiles(df: DataFrame, group_cols: Sequence[str], value_col: str,
                    probs: Sequence[float], ranks: bool = False) -> DataFrame:
    """Quantiles by linear interpolation between order statistics at ``p (n - 1)``.

    Result: group columns, ``p``, ``q``.  Rows with a null value are ignored.
    With ``ranks``, ``probs`` are ranks from 0 instead, which no rounding can shift.

    Values collapse to (group, distinct value, count) and are ranked inside
    order-preserving buckets of their group (a window per bucket, never per
    group).  Bucket totals form a small table whose running sum gives each
    bucket's offset, so every distinct value learns its global rank range;
    the few values covering the needed ranks are then picked by a join with
    the (groups x probabilities) position table.
    """
    g = list(group_cols)
    data = df.where(F.col(value_col).isNotNull()).select(*g, F.col(value_col).cast("double").alias("__v"))
    drop_key = not g
    if drop_key:
        data = data.withColumn("__grp", F.lit(0))
        g = ["__grp"]
    vc = value_counts(data, g, "__v").withColumn("__bk", order_bucket(F.col("__v")))
    wv = Window.partitionBy(*g, "__bk").orderBy("__v").rowsBetween(Window.unboundedPreceding, -1)
    ranked = vc.withColumn("__vb", F.coalesce(F.sum("n").over(wv), F.lit(0)))
    bk = ranked.groupBy(*g, "__bk").agg(F.sum("n").alias("__bn"))
    wcum = Window.partitionBy(*g).orderBy("__bk").rowsBetween(Window.unboundedPreceding, -1)
    bk = bk.select(*g, "__bk", F.coalesce(F.sum("__bn").over(wcum), F.lit(0)).alias("__before"),
                   F.sum("__bn").over(Window.partitionBy(*g)).alias("__n"))
    pos = bk.select(*g, "__n").distinct() \
        .withColumn("p", F.explode(F.array(*[F.lit(float(p)) for p in probs]))) \
        .withColumn("__pos", F.col("p") * (F.lit(1) if ranks else F.col("__n") - 1)) \
        .withColumn("__lo", F.floor("__pos").cast("long")) \
        .withColumn("__hi", F.ceil("__pos").cast("long"))
    start = F.col("__before") + F.col("__vb")
    located = ranked.join(bk, g + ["__bk"]).select(*g, "__v", start.alias("__r0"),
                                                  (start + F.col("n")).alias("__r1"))
    covers = located.join(pos.drop("__n"), g).where(
        ((F.col("__lo") >= F.col("__r0")) & (F.col("__lo") < F.col("__r1"))) |
        ((F.col("__hi") >= F.col("__r0")) & (F.col("__hi") < F.col("__r1"))))
    lo_hit = (F.col("__lo") >= F.col("__r0")) & (F.col("__lo") < F.col("__r1"))
    hi_hit = (F.col("__hi") >= F.col("__r0")) & (F.col("__hi") < F.col("__r1"))
    out = covers.groupBy(*g, "p").agg(
        F.first("__pos").alias("__pos"), F.first("__lo").alias("__lo"),
        F.max(F.when(lo_hit, F.col("__v"))).alias("__vlo"), F.max(F.when(hi_hit, F.col("__v"))).alias("__vhi"))
    keep = [] if drop_key else g
    return out.select(*keep, "p", (F.col("__vlo") + (F.col("__pos") - F.col("__lo")) *
                                  (F.col("__vhi") - F.col("__vlo"))).alias("q"))
