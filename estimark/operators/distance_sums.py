"""Silhouettes from the sums of distances between every point and every group, without all pairs.

Space is halved into cells until none holds many different points.  A point is
compared directly with the points of its own and the touching cells.  The distance
to anything further away is so smooth that a polynomial through a few Chebyshev nodes
of both cells gives it (the fast multipole method in its interpolating form): groups
are summed up into weights at the nodes, level by level, and the sums at the nodes of
a cell are passed down to its halves.  The work per point does not grow with the table.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Nodes per axis of a cell.  With 6, measured on random points, a distance between the closest cells that don't touch is off
#: by at most 1.5e-5 of the space's width and by 3e-7 on average; sums over many points are closer still.
NODES = 6
#: Different points that a cell may hold.
CELL_POINTS = 2000
#: Distances that are held in memory at once.
BLOCK = 1 << 21

_AXIS = np.cos((2 * np.arange(NODES) + 1) * np.pi / (2 * NODES))
_GRID = np.stack(np.meshgrid(*[(_AXIS + 1) / 2] * 3, indexing="ij"), axis=-1).reshape(-1, 3)
_CELL = ["cx", "cy", "cz"]
_TARGET = ["tx", "ty", "tz"]
_WEIGHTS = "cx int, cy int, cz int, label string, w array<double>"


def at_nodes(x: np.ndarray) -> np.ndarray:
    """Share of every node in the value at each point of a cell, whose sides reach from 0 to 1."""
    order = np.arange(1, NODES)
    angle = np.arccos(np.clip(2 * x - 1, -1, 1))
    shares = (1 + 2 * np.cos(angle[..., None] * order) @ np.cos(np.arccos(_AXIS) * order[:, None])) / NODES
    return np.einsum("ni,nj,nk->nijk", shares[:, 0], shares[:, 1], shares[:, 2]).reshape(len(x), -1)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(sum((a[:, i, None] - b[None, :, i]) ** 2 for i in range(3)))


def _weigh(level: int):
    """Points of one cell to the weights of each group at its nodes."""
    def weigh(pdf: pd.DataFrame) -> pd.DataFrame:
        cell = pdf[_CELL].iloc[0].to_numpy()
        return pd.DataFrame([(*cell, label, part["n"].to_numpy() @ at_nodes(part[["x", "y", "z"]].to_numpy() * 2 ** level - cell))
                             for label, part in pdf.groupby("label")], columns=[*_CELL, "label", "w"])
    return weigh


def _gather(pdf: pd.DataFrame) -> pd.DataFrame:
    """Weights of the halves (px, py, pz odd or even) of one cell to its own weights."""
    cell = pdf[_CELL].to_numpy()
    moved = [at_nodes((c % 2 + _GRID) / 2).T @ w for c, w in zip(cell, pdf["w"])]
    sums = pd.Series(moved, index=pdf["label"]).groupby(level=0).agg(lambda x: np.sum(list(x), axis=0))
    return pd.DataFrame([(*(cell[0] // 2), label, w) for label, w in sums.items()], columns=[*_CELL, "label", "w"])


def _pass_down(level: int):
    """For one cell: sums at the nodes of its halves, from its own sums and from halves of touching cells that don't touch them."""
    def passed(pdf: pd.DataFrame) -> pd.DataFrame:
        target = pdf[_TARGET].iloc[0].to_numpy()
        above, sources = pdf[pdf["cx"] < 0], pdf[pdf["cx"] >= 0]
        labels = sorted(pdf["label"].unique())
        at = {label: i for i, label in enumerate(labels)}
        weights = {}
        for cell, label, w in zip(map(tuple, sources[_CELL].to_numpy()), sources["label"], sources["w"]):
            weights.setdefault(cell, np.zeros((len(_GRID), len(labels))))[:, at[label]] = w
        upper = np.zeros((len(_GRID), len(labels)))
        for label, w in zip(above["label"], above["w"]):
            upper[:, at[label]] = w
        out = []
        for cell in (c for c in weights if tuple(x // 2 for x in c) == tuple(target)):
            sums = at_nodes((np.array(cell) % 2 + _GRID) / 2) @ upper
            for other, w in weights.items():
                apart = np.array(other) - cell
                if np.abs(apart).max() > 1:
                    sums += _distances(_GRID, apart + _GRID) @ w / 2 ** level
            out += [(*cell, label, sums[:, i]) for label, i in at.items()]
        return pd.DataFrame(out, columns=[*_CELL, "label", "w"])
    return passed


def _silhouette(level: int, sizes: dict[str, int]):
    """Points of one cell and those of touching cells to the silhouette of each of its points."""
    labels = sorted(sizes)
    total = np.array([sizes[label] for label in labels], float)

    def judged(pdf: pd.DataFrame) -> pd.DataFrame:
        target = pdf[_TARGET].iloc[0].to_numpy()
        far, points = pdf[pdf["n"].isna()], pdf[pdf["n"].notna()]
        own = points[(points[_CELL].to_numpy() == target).all(axis=1)]
        x, others = own[["x", "y", "z"]].to_numpy(), points[["x", "y", "z"]].to_numpy()
        count = (points["label"].to_numpy()[:, None] == np.array(labels)) * points["n"].to_numpy()[:, None]
        sums = np.zeros((len(x), len(labels)))
        step = max(1, BLOCK // max(len(others), 1))
        for i in range(0, len(x), step):
            sums[i:i + step] = _distances(x[i:i + step], others) @ count
        if len(far) and len(x):
            smooth = np.zeros((len(_GRID), len(labels)))
            for label, w in zip(far["label"], far["w"]):
                smooth[:, labels.index(label)] = w
            sums += at_nodes(x * 2 ** level - target) @ smooth
        mine = own["label"].to_numpy()[:, None] == np.array(labels)
        a = sums[mine] / np.maximum((mine @ total) - 1, 1)
        b = np.where(mine, np.inf, sums / total).min(axis=1, initial=np.inf)
        worst = np.maximum(a, b)
        s = np.where((mine @ total == 1) | (worst == 0), 0.0, (b - a) / np.where(worst == 0, 1, worst))
        return pd.DataFrame({"label": own["label"], "n": own["n"].astype("int64"), "s": s})
    return judged


def _near(rows: DataFrame, x: str, y: str, z: str) -> DataFrame:
    """``rows`` once for each cell that touches the cell (x, y, z) or is it."""
    steps = F.array(*[F.struct(*[F.lit(v).alias(n) for v, n in zip((i, j, k), "ijk")])
                      for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1)])
    return rows.withColumn("d", F.explode(steps)).select(
        *[(F.expr(e) + F.col(f"d.{s}")).cast("int").alias(t) for t, e, s in zip(_TARGET, (x, y, z), "ijk")], *rows.columns)


def mean_silhouettes(points: DataFrame, label: str, cols: Sequence[str], cell_points: int = CELL_POINTS) -> DataFrame:
    """Per group of ``points``: label, n and mean_silhouette, by Euclidean distance in three columns.

    All pairs count.  Rows with a null or NaN are left out; a group of one row has silhouette 0, as have points that
    coincide with all of their own and another group.  There must be two groups or more, else the result is empty.
    """
    rows = points.select(F.col(label).cast("string").alias("label"),
                         *[F.col(c).cast("double").alias(a) for c, a in zip(cols, "xyz")]).dropna()
    edge = rows.agg(*[f(a) for a in "xyz" for f in (F.min, F.max)]).first()
    sizes = {r.label: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return points.sparkSession.createDataFrame([], "label string, n long, mean_silhouette double")
    width = max(edge[2 * i + 1] - edge[2 * i] for i in range(3)) * (1 + 1e-9) or 1.0
    sites = rows.select("label", *[((F.col(a) - edge[2 * i]) / width).alias(a) for i, a in enumerate("xyz")]).groupBy(
        "x", "y", "z", "label").agg(F.count("*").alias("n")).cache()

    level = 0
    while True:
        placed = sites.select("*", *[F.floor(F.col(a) * 2 ** level).cast("int").alias(c) for a, c in zip("xyz", _CELL)])
        if placed.groupBy(*_CELL).count().agg(F.max("count")).first()[0] <= cell_points:
            break
        level += 1

    sums = None
    if level > 1:  # before that, all cells touch
        weights = {level: placed.groupBy(*_CELL).applyInPandas(_weigh(level), _WEIGHTS).cache()}
        for i in range(level - 1, 1, -1):
            halves = [F.shiftright(c, 1).alias(f"p{c}") for c in _CELL]
            weights[i] = weights[i + 1].groupBy(*halves).applyInPandas(_gather, _WEIGHTS).cache()
        for i in range(2, level + 1):
            around = _near(weights[i], "cx >> 1", "cy >> 1", "cz >> 1")
            if sums is not None:
                around = around.union(sums.select(*_CELL, *[F.lit(-1)] * 3, "label", "w"))
            sums = around.groupBy(*_TARGET).applyInPandas(_pass_down(i), _WEIGHTS)
    around = _near(placed.withColumn("w", F.lit(None).cast("array<double>")), *_CELL)
    if sums is not None:
        around = around.unionByName(sums.select(*[F.col(c).alias(t) for c, t in zip(_CELL, _TARGET)], "label", "w"),
                                    allowMissingColumns=True)
    found = around.groupBy(*_TARGET).applyInPandas(_silhouette(level, sizes), "label string, n long, s double")
    return found.groupBy("label").agg(F.sum("n").alias("n"), (F.sum(F.col("s") * F.col("n")) / F.sum("n"))
                                      .alias("mean_silhouette"))
