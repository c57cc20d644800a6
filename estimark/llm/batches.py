"""Vectorised text primitives for Arrow batches.

A batch of texts is one flat byte array plus the offset at which each text
starts, so that words, hashes and counts of thousands of documents come from a
few NumPy passes instead of a Python loop over characters.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from estimark.session import checkpoint_dir

SLICE_BYTES = 1 << 20

#: Bytes that end a word: the blank and the five ASCII control blanks.
BLANKS = np.zeros(256, bool)
BLANKS[[32, 9, 10, 11, 12, 13]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_MULTIPLIER = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD6E8FEB86659FD93


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def seeds(n: int, salt: int = 0) -> np.ndarray:
    """``n`` fixed odd 64-bit constants."""
    start = (salt * 0x632BE59BD9B4E019 + 1) % 2 ** 64
    return mix((np.arange(n, dtype=np.uint64) + np.uint64(start)) * np.uint64(_MULTIPLIER)) | np.uint64(1)


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64."""
    out = np.full(max(n, 1), base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


BYTE_CODES = seeds(256, 7)
_POWERS = powers(_WORD_BASE, 4096)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def ids_and_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *more: str) -> DataFrame:
    """Columns doc_id and text, then ``more`` as they are; a row without an id is no document and is left out."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"),
                       *more).where("doc_id is not null")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it from there."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def sampled_labels(labels: DataFrame, id_col: str, label_col: str, per_class: int) -> DataFrame:
    """Columns doc_id and label of up to ``per_class`` rows of each label, chosen by a hash of the id."""
    rows = labels.select(F.col(id_col).cast("long").alias("doc_id"), F.col(label_col).alias("label")).where(
        "doc_id is not null and label is not null").distinct()
    total = rows.groupBy("label").count()
    share = (F.xxhash64("doc_id").bitwiseAND(2 ** 40 - 1) / F.lit(2.0 ** 40)) < F.lit(2.0 * per_class) / F.col("count")
    few = rows.join(total, "label").where(share).drop("count")  # about twice as many as needed, so no label is one large group
    place = F.row_number().over(W.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id"))
    return few.withColumn("place", place).where(F.col("place") <= per_class).select("doc_id", "label")


def slices(batches: Iterable[pa.RecordBatch], text: str | int = "text",
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``max_bytes`` of text; one text is never cut.

    For a column of lists, ``max_bytes`` counts their items.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        column = batch.column(text)
        size = pc.list_value_length(column) if pa.types.is_list(column.type) else pc.binary_length(column)
        size = pc.fill_null(size, 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(size, dtype=np.int64) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts[:-1], cuts[1:]):
            yield batch.slice(a, b - a)


def flatten(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts and their ``n + 1`` bounds; null counts as empty; ``lower`` folds A-Z only."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    flat = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    flat = flat[bounds[0]:bounds[-1]]
    return _LOWER[flat] if lower else flat, bounds - bounds[0]


def word_starts(flat: np.ndarray, bounds: np.ndarray, ends_word: np.ndarray = BLANKS
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``inside`` (byte belongs to a word), ``first`` (byte starts one) and words per text."""
    inside = ~ends_word[flat]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    heads = bounds[:-1][np.diff(bounds) > 0]
    first[heads] = inside[heads]
    total = np.concatenate([[0], np.cumsum(first)])
    return inside, first, np.diff(total[bounds])


def word_hashes(flat: np.ndarray, inside: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word, in order."""
    global _POWERS
    at = np.flatnonzero(inside)
    if not len(at):
        return np.zeros(0, np.uint64)
    starts = np.flatnonzero(first[at])
    place = at - np.repeat(at[starts], np.diff(np.append(starts, len(at))))
    if (longest := int(place.max())) >= len(_POWERS):
        _POWERS = powers(_WORD_BASE, 2 * longest)
    return mix(np.add.reduceat(BYTE_CODES[flat[at]] * _POWERS[place], starts))


def run_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """Hash of every run of ``k`` consecutive words; entry i starts at word i."""
    n = len(words) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.full(n, k, np.uint64)
    for j in range(k):
        out = out * np.uint64(_WORD_BASE) + words[j:j + n]
    return mix(out)
