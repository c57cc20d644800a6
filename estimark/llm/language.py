"""Language of a text by sparse logistic regression on character n-grams.

Texts become TF-IDF weights of hashed runs of one to three characters, scaled to
a constant sum.  A multinomial logistic regression learns from at most
``PER_LANGUAGE`` documents a language by follow-the-regularised-leader with
elastic-net penalties, which leaves most weights exactly zero.  A part of these
documents is kept back to set the temperature that makes scores honest.

Defined results: a null text and one without a letter have the language ``und``
and score 0; labels that are null are not learned; rows without an id are left
out; repeated rows get equal results; without any labels every text is ``und``;
an empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estimark.llm.batches import ids_and_texts, read_documents, sampled_labels, seeds, slices

PER_LANGUAGE = 500
LONGEST = 3
BITS = 14
UNKNOWN = "und"
#: Sum of a text's weights; keeps steps of the learner near one.
MASS = 50.0

_SEEDS = seeds(LONGEST * LONGEST, 3)


def ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all character runs and the text each belongs to, in text order for every length."""
    lowered = pc.utf8_lower(pc.fill_null(texts, "")).to_pylist()
    codes = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    owner = np.repeat(np.arange(len(lowered)), [len(x) for x in lowered])
    buckets, owners = [], []
    for n in range(1, LONGEST + 1):
        size = len(codes) - n + 1
        if size <= 0:
            break
        h = np.zeros(size, np.uint64)
        for j in range(n):
            h += (codes[j:j + size] + np.uint64(1)) * _SEEDS[LONGEST * (n - 1) + j]
        own = owner[:size] == owner[n - 1:]
        buckets.append(((h ^ (h >> np.uint64(29))) * _SEEDS[0] >> np.uint64(64 - BITS)).astype(np.int64)[own])
        owners.append(owner[:size][own])
    return (np.concatenate(buckets), np.concatenate(owners)) if buckets else (np.zeros(0, int), np.zeros(0, int))


def train_ftrl(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int, rate: float = 0.5,
               l1: float = 0.02, l2: float = 0.01, passes: int = 4) -> np.ndarray:
    """Weights (bucket x class) from sparse rows of (buckets, values)."""
    z, n = np.zeros((2 ** BITS, classes)), np.zeros((2 ** BITS, classes))

    def weights(at):
        own = z[at]
        return np.where(np.abs(own) <= l1, 0.0, -(own - np.sign(own) * l1) / ((1 + np.sqrt(n[at])) / rate + l2))
    draw = np.random.default_rng(0)
    for _ in range(passes):
        for i in draw.permutation(len(rows)):
            at, x = rows[i]
            w = weights(at)
            p = np.exp((logit := x @ w) - logit.max())
            p /= p.sum()
            p[labels[i]] -= 1
            g = x[:, None] * p
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / rate * w
            n[at] += g * g
    return weights(slice(None))


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    rarity: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        n, classes = len(texts), len(self.languages)
        has_letter = regex.compile(r"\p{L}").search
        letters = np.array([bool(t and has_letter(t)) for t in texts.to_pylist()], bool)
        if not classes:
            return [UNKNOWN] * n, np.zeros(n)
        bucket, owner = ngrams(texts)
        mass = np.bincount(owner, self.rarity[bucket], n)
        logit = np.column_stack([np.bincount(owner, (self.rarity * self.weights[:, c])[bucket], n)
                                 for c in range(classes)]) * (MASS / np.maximum(mass, 1e-9))[:, None]
        p = np.exp((logit - logit.max(axis=1, keepdims=True)) / self.temperature)
        p /= p.sum(axis=1, keepdims=True)
        best = p.argmax(axis=1)
        names = [self.languages[b] if ok else UNKNOWN for b, ok in zip(best, letters)]
        return names, np.where(letters, p[np.arange(n), best], 0.0)


def fit_language(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "lang", per_language: int = PER_LANGUAGE) -> LanguageModel:
    """Learn from the documents whose language ``labels`` names."""
    chosen = sampled_labels(labels, id_col, label_col, per_language)
    rows = ids_and_texts(docs, id_col, text_col).join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label")

    def counted(batches):
        for part in slices(batches):
            bucket, owner = ngrams(part.column(1))
            key, times = np.unique(owner * 2 ** BITS + bucket, return_counts=True)
            cuts = np.searchsorted(key, np.arange(part.num_rows + 1) * 2 ** BITS)
            buckets, times = (key % 2 ** BITS).astype(np.uint16), times.astype(np.float32)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(2).cast(pa.string()),
                 *(pa.array([x[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())
                   for x in (buckets, times))], ["doc_id", "label", "buckets", "times"])
    seen = sorted(rows.mapInArrow(counted, "doc_id long, label string, buckets binary, times binary")
                  .where("length(buckets) > 0").collect(), key=lambda r: (r["doc_id"], r["label"]))
    languages = sorted({r["label"] for r in seen})
    if not seen:
        return LanguageModel([], np.ones(2 ** BITS), np.zeros((2 ** BITS, 0)), 1.0)
    sparse = [(np.frombuffer(r["buckets"], np.uint16).astype(np.int64), np.frombuffer(r["times"], np.float32))
              for r in seen]
    held = np.bincount(np.concatenate([b for b, _ in sparse]), minlength=2 ** BITS)
    rarity = np.log((1 + len(sparse)) / (1 + held)) + 1
    sparse = [(b, t * rarity[b] * (MASS / (t * rarity[b]).sum())) for b, t in sparse]
    y = np.array([languages.index(r["label"]) for r in seen])
    test = np.arange(len(y)) % 5 == 0
    weights = train_ftrl([s for s, t in zip(sparse, test) if not t] or sparse, y[~test] if (~test).any() else y,
                         len(languages))
    logit = np.array([x @ weights[b] for (b, x), t in zip(sparse, test) if t])

    def loss(temperature):
        scaled = logit / temperature
        top = scaled.max(axis=1)
        return (np.log(np.exp(scaled - top[:, None]).sum(axis=1)) + top - scaled[np.arange(len(scaled)), y[test]]).mean()
    return LanguageModel(languages, rarity, weights, float(min(np.geomspace(0.1, 10, 81), key=loss)))


def predict_language(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, lang_pred and its score."""
    def predicted(batches):
        for part in slices(batches):
            names, score = model.predict(part.column(1))
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(names, pa.string()), pa.array(score)],
                                             ["doc_id", "lang_pred", "score"])
    return ids_and_texts(docs, id_col, text_col).mapInArrow(predicted, "doc_id long, lang_pred string, score double")


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of those that name theirs."""
    docs = read_documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = predict_language(docs, fit_language(docs, docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
