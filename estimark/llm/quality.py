"""Text quality by Bradley-Terry ranking of document pairs.

A good and a bad document form a preference pair.  The model gives every
document a score that is linear in shares of its characters and words, and
learns the weights by logistic loss on the pairs' feature differences, so it
learns what sets good texts apart and not how often they occur.  A quantile of
the scores then becomes the threshold: as large a share of the learning
documents falls below it as is marked bad.

Every pair of a good and a bad labelled document counts, though pairs are never listed.
A document's pull on the weights depends on its own score and on how the scores of the
other label are spread, so each step first counts all scores on a fine grid and then
adds up the documents.  Documents are dealt into blocks with about ``BLOCK`` of each
label, the rarer one repeated alike so that no block lacks it; the pairs within blocks
only tell how far to step.  The driver only sees sums over all blocks.

Defined results: null and empty texts have all-zero features and get a score like
any other; rows without an id are left out; repeated rows get equal scores; with
labels of one class only, or none, every score is 0.5; an empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estimark.llm.batches import (flatten, ids_and_texts, read_documents, run_hashes, slices, word_hashes,
                                  word_starts)
from estimark.operators.scan import value_at_rank

#: Documents of each label in a block, and blocks that one task adds up.
BLOCK = 500
TASK_BLOCKS = 4
#: Points per unit of the grid on which scores are counted, and where it ends.
GRID, FARTHEST = 16, 500
THRESHOLD = 0.3

#: Kinds of bytes: other marks, small letters, capitals, digits, blanks, line ends, marks that end or join clauses, non-ASCII.
_KINDS = np.zeros(256, np.int64)
_KINDS[97:123], _KINDS[65:91], _KINDS[48:58], _KINDS[[9, 32]], _KINDS[[10, 13]] = 1, 2, 3, 4, 5
_KINDS[[ord(c) for c in ",.;:'-"]] = 6
_KINDS[128:] = 7
N_FEATURES = 64 + 6


def features(texts: pa.Array) -> np.ndarray:
    """One row per text: shares of the 64 pairs of neighbouring byte kinds, repetition of words, and lengths."""
    flat, bounds = flatten(texts)
    n, size = len(bounds) - 1, np.diff(bounds)
    out = np.zeros((n, N_FEATURES))
    if not len(flat):
        return out
    kind, owner = _KINDS[flat], np.repeat(np.arange(n), size)
    pair = owner[:-1] * 64 + kind[:-1] * 8 + kind[1:]
    out[:, :64] = np.bincount(pair[owner[1:] == owner[:-1]], minlength=64 * n).reshape(n, 64)
    out[:, :64] /= np.maximum(size, 1)[:, None]
    inside, first, n_words = word_starts(flat, bounds)
    words = word_hashes(flat, inside, first)
    threes, ends = run_hashes(words, 3), np.cumsum(n_words)
    for i in np.flatnonzero(n_words):
        own = words[ends[i] - n_words[i]:ends[i]]
        runs = threes[ends[i] - n_words[i]:ends[i] - 2]
        out[i, 64] = (own[1:] == own[:-1]).mean() if len(own) > 1 else 0
        out[i, 65] = len(np.unique(own)) / len(own)
        out[i, 66] = len(np.unique(runs)) / len(runs) if len(runs) and len(own) > 2 else 1
    out[:, 67] = np.log1p(n_words)
    out[:, 68] = np.log1p(size / np.maximum(n_words, 1))
    out[:, 69] = size > 0
    return out


@dataclass(frozen=True)
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float

    def worth(self, x: np.ndarray) -> np.ndarray:
        return standardised(x, self.mean, self.scale) @ self.weights - self.cut

    def score(self, x: np.ndarray) -> np.ndarray:
        """Between 0 and 1; ``THRESHOLD`` at the cut."""
        return 1 / (1 + np.exp(-np.clip(self.worth(x), -500, 500)))


def standardised(x: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    return np.clip((x - mean) / scale, -8, 8)


def labelled_features(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str) -> DataFrame:
    """Columns doc_id, label and x, the features as bytes, of every document that ``labels`` marks 1 or 0."""
    marks = labels.select(F.col(id_col).cast("long").alias("doc_id"), F.col(label_col).cast("int").alias("label")).where(
        "doc_id is not null and label in (0, 1)").distinct()

    def vectors(batches):
        for part in slices(batches):
            x = features(part.column(1)).astype(np.float32)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array([row.tobytes() for row in x], pa.binary())],
                                             ["doc_id", "x"])
    # features are far smaller than texts, so they are what is moved to the labels
    return ids_and_texts(docs, id_col, text_col).mapInArrow(vectors, "doc_id long, x binary").join(marks, "doc_id")


def _matrix(rows: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(rows), np.float32).reshape(-1, N_FEATURES).astype(float)


def comparison_blocks(rows: DataFrame, n: dict[int, int], size: int = BLOCK) -> DataFrame:
    """Columns good and bad: the features of about ``size`` documents of each label, every document in some block.

    ``n`` holds the number of ``rows`` of each label.
    """
    blocks = -(-max(n.values()) // size)
    copies = {label: min(blocks, max(1, round(blocks * size / count))) for label, count in n.items()}
    first = F.pmod(F.xxhash64("doc_id"), F.lit(blocks))
    more = F.sequence(F.lit(0), F.when(F.col("label") == 1, copies[1] - 1).otherwise(copies[0] - 1))
    dealt = rows.select("label", "x", first.alias("first"), F.explode(more).alias("copy"))
    side = lambda label: F.sort_array(F.collect_list(F.when(F.col("label") == label, F.col("x"))))
    return dealt.groupBy(((F.col("first") + F.col("copy")) % blocks).alias("block")).agg(
        side(1).alias("good"), side(0).alias("bad")).select("good", "bad")


def block_sum(blocks: DataFrame, value: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of ``value(good, bad)`` over all blocks, added up inside Spark."""
    def sums(batches):
        parts = [value(_matrix(good), _matrix(bad)) for batch in batches
                 for good, bad in zip(*(map(lambda rows: rows.as_py(), column) for column in batch.columns))]
        if parts:
            yield pa.RecordBatch.from_arrays([pa.array([sum(parts).tobytes()], pa.binary())], ["total"])
    return blocks.mapInArrow(sums, "total binary").rdd.map(lambda row: np.frombuffer(row[0])).treeReduce(np.add)


def pair_sums(good: np.ndarray, bad: np.ndarray, w: np.ndarray) -> np.ndarray:
    """Number of pairs, then gradient and curvature of the sum of log(1 + exp(-w (good - bad))) over all pairs."""
    p = 1 / (1 + np.exp(np.clip((good @ w)[:, None] - bad @ w, -500, 500)))
    gradient = p.sum(axis=0) @ bad - p.sum(axis=1) @ good
    p *= 1 - p
    cross = good.T @ p @ bad
    curve = (good * p.sum(axis=1)[:, None]).T @ good + (bad * p.sum(axis=0)[:, None]).T @ bad - cross - cross.T
    return np.concatenate([[p.size], gradient, curve.ravel()])


def on_grid(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The four grid points around every score and their shares in it, by cubic interpolation."""
    at = (np.clip(scores, -FARTHEST, FARTHEST) + FARTHEST) * GRID + 1
    low = np.floor(at).astype(np.int64)
    t = at - low
    shares = [-t * (t - 1) * (t - 2) / 6, (t + 1) * (t - 1) * (t - 2) / 2, -(t + 1) * t * (t - 2) / 2, (t + 1) * t * (t - 1) / 6]
    return low[:, None] + np.arange(-1, 3), np.column_stack(shares)


def score_counts(good: np.ndarray, bad: np.ndarray, w: np.ndarray) -> np.ndarray:
    """Number of good, then of bad documents at each grid point."""
    size = 2 * FARTHEST * GRID + 4
    return np.concatenate([np.bincount(at.ravel(), shares.ravel(), size) for at, shares in (on_grid(good @ w), on_grid(bad @ w))])


def misranked(counts: np.ndarray) -> np.ndarray:
    """Per grid point the mean chance that a good document there loses to a bad one, and that a bad one there wins."""
    good, bad = counts.reshape(2, -1)
    used = np.flatnonzero(counts.reshape(2, -1).any(axis=0))
    part = slice(used[0], used[-1] + 1)
    n = part.stop - part.start
    wins = 1 / (1 + np.exp(-np.clip(np.arange(1 - n, n) / GRID, -500, 500)))
    out = np.zeros((2, len(good)))
    out[0, part] = np.convolve(bad[part], wins[::-1])[n - 1:2 * n - 1] / bad.sum()
    out[1, part] = np.convolve(good[part], wins)[n - 1:2 * n - 1] / good.sum()
    return out


def all_pairs_gradient(good: np.ndarray, bad: np.ndarray, w: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """The documents' sums of features times their chance to be misranked: good ones, then bad ones."""
    return np.concatenate([(chance[at] * shares).sum(axis=1) @ x for x, chance in zip((good, bad), chances)
                           for at, shares in [on_grid(x @ w)]])


def rank_pairs(blocks: DataFrame, mean: np.ndarray, scale: np.ndarray, penalty: float = 1e-3, steps: int = 30,
               one_block: bool = False) -> np.ndarray:
    """Bradley-Terry weights: minimise the mean of log(1 + exp(-w (good - bad))) over all pairs by Newton steps.

    With ``one_block`` all pairs are in the only block and need no grid.
    """
    w = np.zeros(k := len(mean))
    total = lambda value: block_sum(blocks, lambda good, bad: value(
        standardised(good, mean, scale), standardised(bad, mean, scale)))
    for _ in range(steps):
        if one_block:
            found = total(lambda good, bad: pair_sums(good, bad, w))
            gradient = found[1:k + 1] / found[0]
        else:
            counts = total(lambda good, bad: score_counts(good, bad, w))
            chances = misranked(counts)
            pulls, found = np.split(total(lambda good, bad: np.concatenate(
                [all_pairs_gradient(good, bad, w, chances), pair_sums(good, bad, w)])), [2 * k])
            n_good, n_bad = counts.reshape(2, -1).sum(axis=1)
            gradient = pulls[k:] / n_bad - pulls[:k] / n_good
        step = np.linalg.solve(found[k + 1:].reshape(k, k) / found[0] + penalty * np.eye(k), gradient + penalty * w)
        w = w - step
        if np.abs(step).max() < 1e-6:
            break
    return w


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality") -> QualityModel:
    """Learn from all documents that ``labels`` marks 1 (good) or 0 (bad)."""
    rows = labelled_features(docs, labels, id_col, text_col, label_col).persist(StorageLevel.MEMORY_AND_DISK)
    n = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(n) < 2:
        rows.unpersist()
        return QualityModel(np.zeros(N_FEATURES), np.ones(N_FEATURES), np.zeros(N_FEATURES), 0.0)
    n_blocks = -(-max(n.values()) // BLOCK)
    # features are small, and many passes over nearly empty partitions would take longer than the sums
    blocks = comparison_blocks(rows, n).coalesce(-(-n_blocks // TASK_BLOCKS)).persist(StorageLevel.MEMORY_AND_DISK)

    def moments(good, bad):
        x = np.concatenate([good, bad])
        return np.concatenate([[len(x)], x.sum(axis=0), (x ** 2).sum(axis=0)])
    size, total, squares = np.split(block_sum(blocks, moments), [1, 1 + N_FEATURES])
    mean = total / size
    scale = np.sqrt(np.maximum(squares / size - mean ** 2, 0)) + 1e-6
    ranker = QualityModel(mean, scale, rank_pairs(blocks, mean, scale, one_block=n_blocks == 1), 0.0)
    blocks.unpersist()

    def worths(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(ranker.worth(_matrix(batch.column(0).to_pylist())))], ["worth"])
    cut = value_at_rank(rows.select("x").mapInArrow(worths, "worth double"), "worth", n[0] - 1)
    rows.unpersist()
    return QualityModel(mean, scale, ranker.weights, float(cut - np.log(THRESHOLD / (1 - THRESHOLD))))


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id and score."""
    def scored(batches):
        for part in slices(batches):
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(model.score(features(part.column(1))))],
                                             ["doc_id", "score"])
    return ids_and_texts(docs, id_col, text_col).mapInArrow(scored, "doc_id long, score double")


def keep_good(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that a model learned from ``labels`` doesn't reject."""
    model, at = fit_quality(docs, labels, id_col, text_col), docs.columns.index(text_col)

    def good(batches):
        for part in slices(batches, at):
            yield part.filter(pa.array(model.score(features(part.column(at))) >= THRESHOLD))
    return docs.mapInArrow(good, docs.schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels; the rest is held out for evaluation."""
    docs, labels = read_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scores = score_quality(docs, fit_quality(docs, labels.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
