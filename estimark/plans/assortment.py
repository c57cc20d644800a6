"""Assortment planning per store: which items fit on limited shelves, and how to spread a budget over items.

Both jobs hold exact optima without bringing a store's items together in one
task.  Spark decides nearly every item from a bound or a price, and only the few
that matter are solved in memory.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estimark.operators.scan import prefix_sums
from estimark.plans.demand import completed_calendar


def _fill(pdf: pd.DataFrame) -> pd.DataFrame:
    """Best selection among the open items of one key, by a table over capacities with traceback."""
    pdf = pdf.sort_values("item").reset_index(drop=True)
    value, weight = pdf["value"].to_numpy("int64"), pdf["weight"].to_numpy("int64")
    room = int(min(pdf["room"].iloc[0], weight.sum()))
    best, taken = np.zeros(room + 1, "int64"), []
    for v, w in zip(value, weight):
        gains = np.zeros(room + 1, bool)
        if w <= room:
            with_it = best[:room + 1 - w] + v
            gains[w:] = with_it > best[w:]
            best[w:] = np.maximum(best[w:], with_it)
        taken.append(np.packbits(gains))
    chosen = np.zeros(len(pdf), bool)
    for i in range(len(pdf) - 1, -1, -1):
        if taken[i][room >> 3] >> (7 - (room & 7)) & 1:
            chosen[i], room = True, room - int(weight[i])
    return pdf[["key", "item"]].assign(chosen=chosen)


def best_selection(items: DataFrame, capacities: DataFrame) -> DataFrame:
    """Per key, the items of highest total value whose weights fit into the capacity.

    ``items`` has key, item, value and weight (whole numbers, one row per item), ``capacities`` has key and capacity.
    Returns ``items`` with ``chosen``.  Items without positive value, or heavier than the capacity, are never chosen;
    weightless ones with a value always are.  Among equally good selections any one may come out, but always the same.

    Items are worth taking down to some value per weight.  That price bounds what any selection can reach; an item that
    lies so far from the price that deciding it otherwise falls short of a known selection is settled at once.  The open
    rest, usually a few dozen items however many there are, goes through a table over capacities.
    """
    rows = items.join(capacities, "key").select("key", "item", *[F.col(c).cast("long").alias(c)
                                                                 for c in ("value", "weight", "capacity")])
    useful = rows.where("value > 0 and weight <= capacity")
    paid = useful.where("weight > 0").withColumn("ratio", F.col("value") / F.col("weight"))
    steps = paid.groupBy("key", "ratio").agg(F.sum("value").alias("value"), F.sum("weight").alias("weight"),
                                             F.max("capacity").alias("capacity"),
                                             F.min(F.struct("value", "weight")).alias("price"))
    before = prefix_sums(steps, ["key"], "ratio", ["value", "weight"], descending=True)
    breaks = before.where("before_weight + weight > capacity").groupBy("key").agg(F.max_by(
        F.struct("ratio", "price", "before_value", "before_weight"), "ratio").alias("at")).select(
        "key", "at.ratio", F.col("at.price.value").alias("p"), F.col("at.price.weight").alias("q"), "at.before_value",
        "at.before_weight")
    paid = paid.withColumnRenamed("ratio", "own").join(breaks, "key", "left")  # without a break everything fits
    margin = F.col("value") * F.col("q") - F.col("p") * F.col("weight")
    extra = F.when((F.col("own") <= F.col("ratio")) & (F.col("weight") <= F.col("capacity") - F.col("before_weight")),
                   F.col("value")).otherwise(0)
    priced = paid.withColumn("margin", margin)
    gap = priced.where("q is not null").groupBy("key").agg(
        (F.max(F.col("p") * F.col("capacity")) + F.sum(F.greatest("margin", F.lit(0)))
         - F.max("q") * (F.max("before_value") + F.max(extra))).alias("gap"))
    priced = priced.join(gap, "key", "left").withColumn(
        "state", F.when(F.col("q").isNull() | (F.col("margin") > F.col("gap")), 1).when(-F.col("margin") > F.col("gap"), 0))
    used = priced.groupBy("key").agg((F.max("capacity") - F.sum(F.when(F.col("state") == 1, F.col("weight")).otherwise(0)))
                                     .alias("room"))
    opened = priced.where("state is null").join(used, "key").select("key", "item", "value", "weight", "room")
    types = dict(opened.dtypes)
    filled = opened.groupBy("key").applyInPandas(
        _fill, f"key {types['key']}, item {types['item']}, chosen boolean").where("chosen").select("key", "item")
    free = useful.where("weight = 0").select("key", "item")
    chosen = priced.where("state = 1").select("key", "item").union(filled).union(free).withColumn("chosen", F.lit(True))
    return items.join(chosen, ["key", "item"], "left").withColumn("chosen", F.coalesce("chosen", F.lit(False)))


def shelf_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store and item: units sold in the last 365 days, and places for the units of its best day then."""
    days = completed_calendar(spark, data_dir).where("units > 0")
    last = days.agg(F.max("sale_date")).first()[0]
    return days.where(F.col("sale_date") > F.date_sub(F.lit(last), 365)).groupBy(
        F.col("store_id").alias("key"), F.col("item_id").alias("item")).agg(
        F.sum("units").cast("long").alias("value"), F.max("units").cast("long").alias("weight"))


def budget_selection(spark: SparkSession, data_dir: str, share: float = 0.5) -> DataFrame:
    """Items that a store should keep on its shelves when only ``share`` of the places they all need is there.

    Each item needs places for its best day of the last year; the selection sells the most units.  One row per store and
    item sold in that year: value (units), weight (places), capacity of the store, chosen.
    """
    items = shelf_items(spark, data_dir).cache()
    capacities = items.groupBy("key").agg(F.floor(share * F.sum("weight")).cast("long").alias("capacity"))
    return best_selection(items, capacities).join(capacities, "key").select(
        F.col("key").alias("store_id"), F.col("item").alias("item_id"), "value", "weight", "capacity", "chosen")


def least_variance(returns: np.ndarray, target: float, ridge: float) -> tuple[np.ndarray, float, float]:
    """Weights >= 0 with sum 1 and mean return ``target`` that vary least, and the prices of both conditions.

    ``returns`` has a column per asset.  An active-set search: free weights solve the conditions of the optimum, one that
    would turn negative leaves, and the asset that would lower the variance most joins.
    """
    mean, n = returns.mean(axis=0), returns.shape[1]
    cov = np.atleast_2d(np.cov(returns, rowvar=False)) + ridge * np.eye(n)
    sides, scale = np.column_stack([np.ones(n), mean]), np.trace(cov) / n
    low, high = int(mean.argmin()), int(mean.argmax())
    w, free = np.zeros(n), np.zeros(n, bool)
    up = (target - mean[low]) / (mean[high] - mean[low]) if mean[high] > mean[low] else 0.0
    w[low] += 1 - up
    w[high] += up
    free[[low, high]] = True
    for _ in range(100 * n + 100):
        at = np.flatnonzero(free)
        a, k = sides[at], len(at)
        system = np.block([[cov[np.ix_(at, at)] / scale, -a], [a.T, np.zeros((2, 2))]])
        found = np.linalg.lstsq(system, np.concatenate([np.zeros(k), [1.0, target]]), rcond=1e-14)[0]
        x, prices = found[:k], found[k:] * scale
        if (x < -1e-12).any():
            out = x < -1e-12
            step = (w[at][out] / (w[at][out] - x[out])).min()
            w[at] = np.maximum(w[at] + step * (x - w[at]), 0)
            gone = at[out][w[at][out] <= 1e-14]
            w[gone], free[gone] = 0, False
            continue
        w[:] = 0
        w[at] = np.maximum(x, 0)
        slope = np.where(free, 0, cov @ w - sides @ prices)
        if slope.min() >= -1e-9 * scale:
            return w, float(prices[0]), float(prices[1])
        free[slope.argmin()] = True
    raise RuntimeError("the least-variance weights did not settle")


def min_variance_weights(series: DataFrame, added: int = 20) -> DataFrame:
    """Long-only weights per key that vary least at the mean return of all its items.

    ``series`` has key, item and ``returns``, arrays of one length per key, 2 or more.  Returns key, item, mean_return and
    weight; weights of a key sum to 1.  A ridge of a billionth of the mean variance makes the weights unique.

    The weights are solved for a few items of each key.  Spark then prices all other items, the ``added`` that would lower
    the variance most join, and this goes on until none is left.  At most about as many items as ``returns`` has entries
    get a weight, so the driver holds a small table for each key, whatever the number of its items.
    """
    total = F.aggregate("returns", F.lit(0.0), lambda s, x: s + x)
    rows = series.withColumn("mean_return", total / F.size("returns")).withColumn("spread", F.aggregate(
        "returns", F.lit(0.0), lambda s, x: s + x * x) / F.size("returns") - F.col("mean_return") ** 2).cache()
    entry = lambda first: F.struct(F.col(first), "item", "returns")
    start = rows.groupBy("key").agg(F.avg("mean_return").alias("target"), F.avg("spread").alias("spread"),
                                    F.min(entry("mean_return")).alias("low"), F.max(entry("mean_return")).alias("high"),
                                    F.min(entry("spread")).alias("calm")).collect()
    pools = {r.key: {x.item: x.returns for x in (r.low, r.high, r.calm)} for r in start}
    goal = {r.key: (r.target, 1e-9 * r.spread) for r in start}
    solved, waiting = {}, set(pools)
    types = dict(rows.dtypes)
    while waiting:
        prices = []
        for key in waiting:
            names = sorted(pools[key])
            returns = np.array([pools[key][i] for i in names]).T
            w, one, gain = least_variance(returns, *goal[key])
            solved[key] = {i: float(x) for i, x in zip(names, w) if x > 0}
            mix = returns @ w
            prices.append((key, ((mix - mix.mean()) / (len(mix) - 1)).tolist(), one, gain, goal[key][1], names))
        priced = rows.join(rows.sparkSession.createDataFrame(prices, f"key {types['key']}, mix array<double>, one double, gain double, "
                                                     f"ridge double, names array<{types['item']}>"), "key")
        slope = F.aggregate(F.zip_with("returns", "mix", lambda a, b: a * b), F.lit(0.0), lambda s, x: s + x) \
            - F.col("one") - F.col("gain") * F.col("mean_return")
        better = priced.withColumn("slope", slope).where(
            (F.col("slope") < -10 * F.col("ridge")) & ~F.array_contains("names", F.col("item")))
        place = F.row_number().over(Window.partitionBy("key").orderBy("slope", "item"))
        waiting = set()
        for r in better.withColumn("place", place).where(F.col("place") <= added).select("key", "item", "returns").collect():
            pools[r.key][r.item] = r.returns
            waiting.add(r.key)
    weights = rows.sparkSession.createDataFrame([(k, i, w) for k, part in solved.items() for i, w in part.items()],
                          f"key {types['key']}, item {types['item']}, weight double")
    return rows.join(weights, ["key", "item"], "left").select("key", "item", "mean_return",
                                                              F.coalesce("weight", F.lit(0.0)).alias("weight"))



def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store and item, the relative change of units from each month to the next.

    Items count if they sold in every month in which their store did.
    """
    months = completed_calendar(spark, data_dir).where("units > 0").groupBy(
        F.col("store_id").alias("key"), F.col("item_id").alias("item"), F.trunc("sale_date", "month").alias("month")).agg(
        F.sum("units").cast("double").alias("units"))
    span = months.groupBy("key").agg(F.count_distinct("month").alias("months")).where("months > 2")
    lists = months.groupBy("key", "item").agg(F.array_sort(F.collect_list(F.struct("month", "units"))).alias("m"))
    return lists.join(span, "key").where("size(m) = months").select("key", "item", F.expr(
        "transform(sequence(2, size(m)), i -> m[i - 1].units / m[i - 2].units - 1)").alias("returns"))


def store_min_variance_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """How to spread a store's budget over its items so that demand grows steadily at the items' mean rate.

    One row per store and item that sold in every month: mean monthly growth and weight.
    """
    return min_variance_weights(monthly_growth(spark, data_dir)).select(
        F.col("key").alias("store_id"), F.col("item").alias("item_id"), "mean_return", "weight")
