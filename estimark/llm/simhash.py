"""Near duplicates by SimHash fingerprints and pigeonring filtering.

A fingerprint has a bit for each of the 64 bits of a hash: set if over half of a
text's word runs have it set in theirs.  Similar texts differ in few bits.

The 64 bits are cut into as many segments as differing bits are allowed, plus one,
laid out on a ring.  If two fingerprints differ in at most ``bits`` places, some
segment starts a chain in which the differences of the first l segments never exceed
l shares of the budget.  So that segment is equal, and the next one nearly so:
fingerprints meet by an equal segment, and crowded places divide by the next link
of the chain.  Only pairs that pass the whole chain get the full Hamming check.

Equal fingerprints take part once.  Defined results: text is split at ASCII blanks
after folding A-Z; a text with fewer words than a run is one run; a text without
words, or null, has fingerprint zero and is linked like any other; rows without an
id are left out; a repeated id keeps a row for each of its rows; an empty table gives
an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estimark.llm import linking
from estimark.llm.batches import cut_lineage, flatten, ids_and_texts, read_documents, slices, word_starts

SEED = 42
#: Runs whose bits are counted at once.
RUNS = 1 << 17


def fingerprints_of(flat: np.ndarray, bounds: np.ndarray, k: int) -> np.ndarray:
    """The fingerprint of every text."""
    inside, first, n_words = word_starts(flat, bounds)
    start = np.flatnonzero(first)
    at = np.flatnonzero(inside)
    # one blank between words: the place of a word in its joined text, and where it ends
    head = np.searchsorted(at, start)
    length = np.diff(np.append(head, len(at)))
    end = np.cumsum(length + 1) - 1
    joined = np.full(int(end[-1]) + 1 if len(end) else 0, 32, np.uint8)
    joined[np.arange(len(at)) + np.repeat(np.arange(len(start)), length)] = flat[at]
    data, digest = memoryview(joined.tobytes()), xxhash.xxh64_intdigest
    n_runs = np.where(n_words > 0, np.maximum(n_words - k + 1, 1), 0)
    text = np.repeat(np.arange(len(n_words)), n_runs)
    place = np.arange(len(text)) - np.repeat(np.cumsum(n_runs) - n_runs, n_runs)
    word = place + (np.cumsum(n_words) - n_words)[text]
    ends = end[word + np.minimum(n_words[text], k) - 1].tolist()
    starts = (end - length)[word].tolist()
    ones = np.zeros((len(n_words), 64), np.int64)
    for i in range(0, len(text), RUNS):
        hashes = np.fromiter((digest(data[a:b], SEED) for a, b in zip(starts[i:i + RUNS], ends[i:i + RUNS])), np.uint64)
        own = text[i:i + RUNS]
        new = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones[own[new]] += np.add.reduceat(bits, new, axis=0, dtype=np.int64)
    return np.packbits(2 * ones > n_runs[:, None], axis=1, bitorder="little").view(np.uint64).ravel()


def _fingerprints(k: int):
    def found(batches):
        for part in slices(batches):
            prints = fingerprints_of(*flatten(part.column(1), lower=True), k)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(prints.view(np.int64))], ["doc_id", "print"])
    return found


def segments(bits: int) -> list[tuple[int, int]]:
    """First bit and length of each of the ``bits + 1`` segments."""
    edges = [round(i * 64 / (bits + 1)) for i in range(bits + 2)]
    return [(a, b - a) for a, b in zip(edges[:-1], edges[1:])]


def chained(differing: np.ndarray, bits: int) -> np.ndarray:
    """Whether some segment starts a chain whose first l segments differ in at most l * bits / (bits + 1) places."""
    cuts = segments(bits)
    found = np.zeros(len(differing), bool)
    counts = [np.bitwise_count((differing >> np.uint64(a)) & np.uint64(2 ** n - 1)) for a, n in cuts]
    for i in range(len(cuts)):
        total, held = np.zeros(len(differing), np.int64), np.ones(len(differing), bool)
        for step in range(len(cuts)):
            total += counts[(i + step) % len(cuts)]
            held &= total * len(cuts) <= (step + 1) * bits
        found |= held
    return found


def _print_links(bits: int):
    def linked(data):
        prints = np.array(data, np.int64).view(np.uint64)

        def near(x, others):
            differing = prints[others] ^ prints[x]
            hit = chained(differing, bits)
            hit[hit] = np.bitwise_count(differing[hit]) <= bits
            return hit
        return near
    return linked


def _meetings(prints: DataFrame, bits: int) -> DataFrame:
    """Rows (doc_id, node) that bring together all fingerprints in which a chain may start at the same segment.

    The first segment of a chain is equal, and the first two differ in one bit at most.  Where many share the first, they
    meet by both instead, once for every bit of the second that may differ.
    """
    cuts = segments(bits)
    ring = F.array(*(F.shiftrightunsigned("print", a).bitwiseAND(2 ** n - 1) for a, n in cuts + cuts[:1]))
    rows = prints.select("doc_id", F.explode(F.transform(F.sequence(F.lit(0), F.lit(bits)), lambda i: F.struct(
        i.alias("segment"), F.get(ring, i).alias("own"), F.get(ring, i + 1).alias("next")))).alias("link")).select(
        "doc_id", "link.*")
    sizes = rows.groupBy("segment", "own").agg(F.count("*").alias("n")).where("n > 1")
    rows = rows.join(sizes, ["segment", "own"])
    masks = F.array(*(F.lit(-1 - 2 ** i) for i in range(max(n for _, n in cuts))))
    crowded = rows.where(F.col("n") > linking.NODE_DOCS).select("*", F.posexplode(masks).alias("bit", "mask"))
    return rows.where(F.col("n") <= linking.NODE_DOCS).select("doc_id", F.xxhash64("segment", "own").alias("node")).union(
        crowded.select("doc_id", F.xxhash64("segment", "own", "bit", F.col("next").bitwiseAND(F.col("mask"))).alias("node")))


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", k: int = 3,
                   bits: int = 2) -> DataFrame:
    """Per row of ``docs``: doc_id, print (the fingerprint as a signed number) and component_id, the smallest id reachable.

    Texts link when the fingerprints of their ``k``-word runs, repeats included, differ in at most ``bits`` places.
    """
    rows = cut_lineage(ids_and_texts(docs, id_col, text_col).mapInArrow(_fingerprints(k), "doc_id long, print long"))
    heads = cut_lineage(rows.groupBy("print").agg(F.min("doc_id").alias("least")).select(
        F.col("print").alias("doc_id"), "print", "least"))  # a fingerprint is its own id while links are sought
    meetings = cut_lineage(_meetings(heads, bits)).withColumn("size", F.lit(0))
    linked = linking.linked_components(meetings, lambda _: heads.select("doc_id", "print"), _print_links(bits))
    groups = heads.join(linked, heads["print"] == linked["id"], "left").select(
        "print", "least", F.coalesce("component", "print").alias("component"))
    smallest = groups.groupBy("component").agg(F.min("least").alias("component_id"))
    return rows.join(groups.join(smallest, "component").select("print", "component_id"), "print").select(
        "doc_id", "print", "component_id")


def simhash_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document, in hexadecimal, and its group of near duplicates."""
    return simhash_groups(read_documents(spark, data_dir)).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
