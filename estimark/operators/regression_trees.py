"""Boosted regression trees on histograms, for many targets, groups and folds side by side.

Features are cut into bins at quantiles of their values.  Rows with equal bins get the same
prediction from every tree, so Spark first merges them into cells with their number of
rows and the sum of each target, which is all that squared errors need.  Every pass over
the cells then returns the sums from which all trees being grown choose their next splits.
"""

from __future__ import annotations

import math
import pickle
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from estimark.operators.boosting import BINS, Forest, _descend, _total

#: Cells per task; small tables use all cores unless tasks would have fewer than the second number.
BLOCK_CELLS, FEW_CELLS = 20_000, 3000


@dataclass
class Regression(Forest):
    """Trees for the target with number ``target``, learned from ``group`` (all rows if None) without the fold ``left_out``.

    They only see the features numbered in ``columns``.  With ``start``, they predict what its predictions leave over.
    """
    target: int = 0
    group: int | None = None
    columns: tuple[int, ...] = ()
    start: Regression | None = None


def with_bins(rows: DataFrame, features: list[str], by: list[str]) -> DataFrame:
    """``rows`` with columns bin0, bin1 and so on: in which bin each feature lies among the rows with equal ``by``.

    Borders are quantiles of a feature's distinct values, so that one frequent value, such as no earnings, takes one bin.
    """
    shares = [i / BINS for i in range(1, BINS)]
    values = rows.select(*by, F.posexplode(F.array(*[F.col(f).cast("double") for f in features])).alias("feature", "x")).distinct()
    cuts = values.groupBy(*by).agg(*[
        F.array_distinct(F.percentile_approx(F.when(F.col("feature") == i, F.col("x")), shares, 20 * BINS)).alias(f"cuts{i}")
        for i in range(len(features))])
    rows = rows.join(F.broadcast(cuts), by) if by else rows.crossJoin(F.broadcast(cuts))
    place = lambda f, i: F.size(F.filter(f"cuts{i}", lambda c: c <= F.col(f)))
    return rows.withColumns({f"bin{i}": place(f, i) for i, f in enumerate(features)}).drop(
        *(f"cuts{i}" for i in range(len(features))))


def regression_cells(rows: DataFrame, n_features: int, targets: list[str]) -> RDD:
    """Blocks (bins, fold, group, rows, sums of targets) of the cells of ``rows``, one per task."""
    bins = [f"bin{i}" for i in range(n_features)]
    cells = rows.groupBy(*bins, F.col("fold").cast("long").alias("fold"), F.col("group").cast("long").alias("group")).agg(
        F.count("*").alias("n"), *[F.sum(F.col(t).cast("double")).alias(f"sum{i}") for i, t in enumerate(targets)]).persist()
    count = cells.count()
    tasks = max(1, math.ceil(count / BLOCK_CELLS), min(rows.sparkSession.sparkContext.defaultParallelism, count // FEW_CELLS))

    def block(batches):
        if batches := [b for b in batches if b.num_rows]:
            columns = [c.to_numpy() for c in pa.Table.from_batches(batches).columns]
            found = (np.column_stack(columns[:n_features]).astype(np.uint8), *columns[n_features:n_features + 3],
                     np.column_stack(columns[n_features + 3:]))
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(found)], pa.binary())], ["block"])
    blocks = cells.repartition(tasks).mapInArrow(block, "block binary").rdd.map(lambda row: pickle.loads(row[0])).persist()
    blocks.count()
    cells.unpersist()
    return blocks


def _level_sums(growing: list[tuple], level: int, scale: np.ndarray, block: tuple) -> np.ndarray:
    """What is left of the target, and rows, by forest, node of ``level``, feature and bin."""
    bins, fold, group, n, totals, margins = block
    sums = np.zeros((len(growing), 2 ** level, len(growing[0][3]), BINS, 2))
    for i, (target, left_out, own_group, columns, feature, last_left) in enumerate(growing):
        own = np.flatnonzero((fold != left_out) & ((group == own_group) | (own_group is None)))
        x, rows = bins[own], n[own]
        left = np.rint(scale[target] * (totals[own, target] - rows * margins[own, i]))
        node = BINS * _descend(x, feature, last_left, level)
        for j, column in enumerate(columns):
            for k, value in enumerate((left, rows)):
                sums[i, :, j, :, k] = np.bincount(node + x[:, column], value, 2 ** level * BINS).reshape(-1, BINS)
    return sums


def _splits(sums: np.ndarray, columns: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature and last left bin that lower each node's squared error most, and the means on both sides."""
    left = np.cumsum(sums, axis=2)
    total = left[:, :, -1:]
    right = total - left
    score = lambda x: x[..., 0] ** 2 / np.maximum(x[..., 1], 1)
    gain = score(left) + score(right) - score(total)
    gain[(left[..., 1] < 1) | (right[..., 1] < 1)] = 0
    node = np.arange(len(gain))
    best, last = np.divmod(gain.reshape(len(gain), -1).argmax(axis=1), BINS)
    last[gain[node, best, last] <= 0] = BINS - 1
    means = [x[node, best, last, 0] / np.maximum(x[node, best, last, 1], 1) for x in (left, right)]
    return np.array(columns)[best], last, np.column_stack(means).ravel()


def _advance(trees: list[tuple], block: tuple) -> tuple:
    """Add the newest tree of every forest to its predictions, the last array of a block."""
    *cells, margins = block
    return *cells, margins + np.column_stack([value[_descend(cells[0], feature, last_left, depth)]
                                              for depth, feature, last_left, value in trees])


def _started(starts: list[Regression | None], block: tuple) -> tuple:
    bins = block[0]
    return *block, np.column_stack([s.margin(bins) if s else np.zeros(len(bins)) for s in starts])


def fit_regressions(cells: RDD, forests: list[Regression], rounds: int) -> list[Regression]:
    """Grow ``rounds`` trees of equal depth and number of columns in every forest; all share the passes over ``cells``.

    The first tree counts in full, later ones by the forest's rate.  Targets are added up as whole numbers of small units,
    so that no order of adding changes a split.
    """
    size = _total(cells.map(lambda block: np.abs(block[4]).sum(axis=0)))
    if size is None:
        raise ValueError("no rows to learn from")
    scale = 2.0 ** np.floor(48 - np.log2(np.maximum(size, 1e-200)))
    state, used = cells.map(partial(_started, [f.start for f in forests])).persist(), []
    for turn in range(rounds):
        for f in forests:
            f.feature.append(np.zeros(2 ** f.depth - 1, np.int64))
            f.last_left.append(np.full(2 ** f.depth - 1, BINS - 1))
        for level in range(forests[0].depth):
            growing = [(f.target, f.left_out, f.group, f.columns, f.feature[-1], f.last_left[-1]) for f in forests]
            sums = _total(state.map(partial(_level_sums, growing, level, scale)))
            if not turn and not level and not sums[:, 0, 0, :, 1].sum(axis=1).all():
                raise ValueError("a fold holds all rows of its group, so none are left to learn from")
            nodes = slice(2 ** level - 1, 2 ** (level + 1) - 1)
            for f, own in zip(forests, sums):
                f.feature[-1][nodes], f.last_left[-1][nodes], means = _splits(own, f.columns)
                if level == f.depth - 1:
                    f.value.append((f.rate if turn else 1.0) * means / scale[f.target])
        if turn + 1 < rounds:
            trees = [(f.depth, f.feature[-1], f.last_left[-1], f.value[-1]) for f in forests]
            used.append(state)
            state = state.map(partial(_advance, trees)).persist()
        if len(used) > 2:  # the newest blocks exist by now
            used.pop(0).unpersist()
    for rdd in (*used, state):
        rdd.unpersist()
    return forests


def with_predictions(rows: DataFrame, n_features: int, models: dict[str, list[Regression]],
                     given: dict[str, dict[int, int]] | None = None) -> DataFrame:
    """``rows`` without bins and with a column per entry of ``models``: the prediction by the one that left out the row's fold.

    ``given`` sets the bins of some features to fixed values for some of the columns.
    """
    bins = [f"bin{i}" for i in range(n_features)]
    kept = rows.drop(*bins)

    def predict(frames):
        for frame in frames:
            x, fold = frame[bins].to_numpy(np.uint8), frame["fold"].to_numpy()
            frame = frame.drop(columns=bins)
            for name, forests in models.items():
                seen, out = x.copy(), np.full(len(x), np.nan)
                for column, value in (given or {}).get(name, {}).items():
                    seen[:, column] = value
                for forest in forests:
                    own = fold == forest.left_out
                    out[own] = forest.margin(seen[own])
                frame[name] = out
            yield frame
    schema = StructType([*kept.schema.fields, *(StructField(name, DoubleType()) for name in models)])
    return rows.select(*kept.columns, *bins).mapInPandas(predict, schema)
