"""Toxic passages by subword embeddings averaged into a linear softmax.

Every passage of ``PASSAGE_WORDS`` words is the average of the vectors of its
words' character runs, so a misspelt insult shares most of its vectors with the
usual spelling.  Vectors and softmax weights are learned together.  Labels mark
documents, not passages: the first passes take all passages of a toxic document
as toxic, later ones only those that the model finds most toxic in it.  A text is
as toxic as its worst passage; learning documents kept back turn that passage's
score and the number of passages into a probability.

The driver sees at most ``PER_CLASS`` texts a class, of ``LEARNED_BYTES`` together;
whole texts of any length are learned from, and scored where they lie.

Defined results: null, empty and blank texts have no passage and score 0; rows
without an id are left out; repeated rows get equal scores; with labels of one
class only, or none, every score is 0; an empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from estimark.llm.batches import (BYTE_CODES, flatten, ids_and_texts, read_documents, sampled_labels, seeds,
                                  slices, word_starts)

PER_CLASS = 500
#: Text of each label that is learned from; the text that passes this size is the last one.
LEARNED_BYTES = 32 << 20
PASSAGE_WORDS = 3
ROUNDS = 3
PASSES = 6
RATE = 0.3
RUNS = (3, 4, 5)
BITS = 16
SIZE = 8
THRESHOLD = 0.3

_SEEDS = seeds(max(RUNS), 5)


def subwords(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all character runs, the passage of each, and the number of passages per text.

    A run may start or end with the blank beside its word but doesn't cross it.
    """
    texts = pc.binary_join_element_wise(pc.fill_null(texts, ""), "", " ")
    flat, bounds = flatten(pc.binary_join_element_wise("", texts, " "), lower=True)
    inside, first, n_words = word_starts(flat, bounds)
    n_passages = -(-n_words // PASSAGE_WORDS)
    word = np.arange(n_words.sum()) - np.repeat(np.cumsum(n_words) - n_words, n_words)
    passage_of_word = np.repeat(np.cumsum(n_passages) - n_passages, n_words) + word // PASSAGE_WORDS
    blanks, word_at = np.concatenate([[0], np.cumsum(~inside)]), np.cumsum(first) - 1
    buckets, passages = [], []
    codes = BYTE_CODES[flat]
    for n in RUNS:
        size = len(flat) - n + 1
        if size <= 0:
            break
        at = np.flatnonzero(blanks[n - 1:n - 1 + size] == blanks[1:1 + size])
        h = np.zeros(len(at), np.uint64)
        for j in range(n):
            h += (codes[at + j] ^ _SEEDS[j]) * _SEEDS[(j + n) % len(_SEEDS)]
        buckets.append(((h ^ (h >> np.uint64(31))) * _SEEDS[0] >> np.uint64(64 - BITS)).astype(np.int32))
        passages.append(passage_of_word[word_at[at + 1]].astype(np.int32))
    if not buckets:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), n_passages
    return np.concatenate(buckets), np.concatenate(passages), n_passages


def train_passages(bucket: np.ndarray, starts: np.ndarray, size: np.ndarray, y: np.ndarray, passes: int = PASSES,
                   rate: float = RATE, batch: int = 2000) -> tuple[np.ndarray, float]:
    """Learn vectors of buckets and softmax weights by Adagrad steps on batches of passages.

    Passage i has the buckets from ``starts[i]`` on.  Returns the log-odds of every bucket and of a passage without any.
    """
    draw = np.random.default_rng(0)
    vectors, out = draw.normal(0, 0.1, (2 ** BITS, SIZE)), np.zeros((SIZE + 1, 2))
    seen, seen_out = np.full(2 ** BITS, 1e-6), np.full(out.shape, 1e-6)
    weight = np.where(y == 1, 0.5 / max(y.sum(), 1), 0.5 / max((1 - y).sum(), 1)) * len(y)
    for _ in range(passes):
        order = draw.permutation(len(y))
        for a in range(0, len(order), batch):
            own = order[a:a + batch]
            n = size[own]
            at = np.repeat(starts[own] - (np.cumsum(n) - n), n) + np.arange(n.sum())
            ids, row = bucket[at], np.repeat(np.arange(len(own)), n)
            mean = np.column_stack([np.bincount(row, vectors[ids, d], len(own)) for d in range(SIZE)]) / n[:, None]
            x = np.column_stack([mean, np.ones(len(own))])
            p = np.exp((logit := x @ out) - logit.max(axis=1, keepdims=True))
            p /= p.sum(axis=1, keepdims=True)
            p[np.arange(len(own)), y[own]] -= 1
            p *= weight[own][:, None]
            back = (p @ out[:SIZE].T) / n[:, None]
            step = np.column_stack([np.bincount(ids, back[row, d], 2 ** BITS) for d in range(SIZE)])
            grad = x.T @ p / len(own)
            seen_out += grad ** 2
            out -= rate * grad / np.sqrt(seen_out)
            seen += (step ** 2).sum(axis=1)
            vectors -= rate * step / np.sqrt(seen)[:, None]
    return vectors @ (out[:SIZE, 1] - out[:SIZE, 0]), float(out[SIZE, 1] - out[SIZE, 0])


@dataclass(frozen=True)
class ToxicityModel:
    odds: np.ndarray
    bias: float
    scale: np.ndarray

    def worst(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of each text's most toxic passage, and its number of passages."""
        bucket, passage, n_passages = subwords(texts)
        total = int(n_passages.sum())
        each = np.bincount(passage, self.odds[bucket], total) / np.maximum(np.bincount(passage, minlength=total), 1)
        out, full = np.full(len(n_passages), -np.inf), n_passages > 0
        if full.any():
            out[full] = np.maximum.reduceat(each, (np.cumsum(n_passages) - n_passages)[full]) + self.bias
        return out, n_passages

    def score(self, texts: pa.Array) -> np.ndarray:
        worst, n = self.worst(texts)
        full = n > 0
        z = self.scale[0] * np.where(full, worst, 0) + self.scale[1] * np.log1p(n) + self.scale[2]
        return np.where(full & (z > -500), 1 / (1 + np.exp(-np.clip(z, -500, 500))), 0.0)


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float = 1e-3) -> np.ndarray:
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(w))
        w -= np.linalg.solve(curve, x.T @ (weight * (p - y)) + penalty * w)
    return w


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", per_class: int = PER_CLASS) -> ToxicityModel:
    """Learn from documents of any length that ``labels`` marks 1 (toxic) or 0.

    Up to ``per_class`` documents of each label are learned from, chosen by a hash of the id.
    """
    chosen = sampled_labels(labels, id_col, label_col, per_class)
    before = F.sum(F.octet_length("text")).over(
        W.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id").rowsBetween(W.unboundedPreceding, -1))
    seen = ids_and_texts(docs, id_col, text_col).where("text is not null").join(F.broadcast(chosen), "doc_id").withColumn(
        "before", before).where(F.coalesce("before", F.lit(0)) < LEARNED_BYTES).select(
        "doc_id", F.col("label").cast("int"), "text").collect()
    marks = {r["label"]: r["count"] for r in labels.groupBy(F.col(label_col).cast("int").alias("label")).count()
             .where("label in (0, 1)").collect()}
    seen = sorted((r for r in seen if r["text"].strip(" \t\n\v\f\r")), key=lambda r: r["doc_id"])
    return learn_texts([r["text"] for r in seen], np.array([r["label"] for r in seen]), marks)


def learn_texts(texts: list[str], y: np.ndarray, marks: dict[int, int]) -> ToxicityModel:
    """Learn from texts with words and their labels; ``marks`` says how many documents have each label."""
    if not len(y) or y.min() == y.max():
        return ToxicityModel(np.zeros(2 ** BITS), 0.0, np.array([0.0, 0.0, -500.0]))
    buckets, sizes, n_passages = [], [], []
    for a in range(0, len(texts), 50):
        bucket, passage, n = subwords(pa.array(texts[a:a + 50]))
        buckets.append(bucket[np.argsort(passage, kind="stable")].astype(np.uint16))
        sizes.append(np.bincount(passage, minlength=n.sum()))
        n_passages.append(n)
    bucket, size, n = np.concatenate(buckets), np.concatenate(sizes), np.concatenate(n_passages)
    starts, doc, first = np.cumsum(size) - size, np.repeat(np.arange(len(y)), n), np.cumsum(n) - n
    learn, marked = np.arange(len(y)) % 3 != 0, y[doc]
    for _ in range(ROUNDS):
        use = learn[doc]
        odds, bias = train_passages(bucket, starts[use], size[use], marked[use])
        each = np.add.reduceat(odds.astype(np.float32)[bucket], starts) / size
        worst = np.maximum.reduceat(each, first)
        usual = np.quantile(worst[learn & (y == 0)], 0.9)
        marked = ((y[doc] == 1) & ((each >= worst[doc]) | (each > usual))).astype(int)
    weight = np.where(y == 1, marks[1] / (y == 1).sum(), marks[0] / (y == 0).sum()) * len(y) / sum(marks.values())
    x = np.column_stack([worst + bias, np.log1p(n), np.ones(len(y))])
    return ToxicityModel(odds, bias, _logistic(x[~learn], y[~learn], weight[~learn]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id and the probability that it is toxic."""
    def scored(batches):
        for part in slices(batches):
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(model.score(part.column(1)))],
                                             ["doc_id", "score"])
    return ids_and_texts(docs, id_col, text_col).mapInArrow(scored, "doc_id long, score double")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labels; the rest is held out for evaluation."""
    docs, labels = read_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    scores = score_toxicity(docs, fit_toxicity(docs, labels.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
