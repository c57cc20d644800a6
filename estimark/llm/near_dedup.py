"""Near duplicates by a chosen-path set similarity join.

A document is the set of its distinct runs of five words.  Independent trees
branch the documents: at each node a document goes to the child named by its
smallest token under one of 64 hash orders, so two sets of similarity s stay
together with probability s at each step.  Nodes that are small enough are
compared exhaustively on short sketches, larger ones branch again, some into two
children, so that deep nodes lose no more similar pairs than shallow ones.

Sketches only propose candidates.  The full sets of the proposed groups are then
brought together and linked by their exact similarity, and the links' connected
components are the groups of near duplicates.  Documents with equal sets take
part as one.  What is too large for one task is compared in blocks, first with its
smallest id, then whatever is not yet connected with all the rest.  No pair list is
ever written: each block yields at most one link per member.

Defined results: text is split at ASCII blanks after folding A-Z; a text with
fewer words than a run is one run; null, empty and blank texts have an empty set
and link to nothing; rows without an id are left out; rows that repeat an id are
one document when their texts are equal; an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estimark.llm import linking
from estimark.llm.batches import (cut_lineage, flatten, ids_and_texts, mix, read_documents, run_hashes, seeds,
                                  slices, word_hashes, word_starts)
from estimark.llm.linking import linked_components, sent_if_small

ORDERS = 64
TREES = 16

_ORDER_SEEDS = seeds(ORDERS, 11)


def shingle_sets(flat: np.ndarray, bounds: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct run hashes of every text, concatenated, and their number per text."""
    inside, first, n_words = word_starts(flat, bounds)
    words = word_hashes(flat, inside, first)
    runs = run_hashes(words, k)
    sets, at = [], 0
    for n in n_words.tolist():
        if n >= k:
            own = np.sort(runs[at:at + n - k + 1])
            own = own[np.append(True, own[1:] != own[:-1])]
        else:
            own = run_hashes(words[at:at + n], n) if n else words[:0]
        sets.append(own)
        at += n
    return np.concatenate([words[:0], *sets]), np.array([len(x) for x in sets], np.int64)


def _signatures(k: int):
    """Per document: set size, two checks of the set, its smallest token under each hash order, and their last bytes."""
    def signed(batches):
        for part in slices(batches):
            tokens, size = shingle_sets(*flatten(part.column(1), lower=True), k)
            full = size > 0
            starts = (np.cumsum(size) - size)[full]
            sums = np.zeros((2, len(size)), np.uint64)
            least = np.zeros((len(size), ORDERS), np.uint32)
            if full.any():
                sums[0, full] = np.add.reduceat(tokens, starts)
                sums[1, full] = np.add.reduceat(mix(tokens), starts)
                for i, seed in enumerate(_ORDER_SEEDS):
                    least[full, i] = np.minimum.reduceat((tokens * seed) >> np.uint64(32), starts)
            raw, short = least.tobytes(), least.astype(np.uint8).tobytes()
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(size), *(pa.array(x.view(np.int64)) for x in sums),
                 pa.array([raw[i:i + 4 * ORDERS] for i in range(0, len(raw), 4 * ORDERS)], pa.binary()),
                 pa.array([short[i:i + ORDERS] for i in range(0, len(short), ORDERS)], pa.binary())],
                ["doc_id", "n_shingles", "sum1", "sum2", "signature", "sketch"])
    return signed


def _sets(k: int):
    def sets(batches):
        for part in slices(batches):
            tokens, size = shingle_sets(*flatten(part.column(1), lower=True), k)
            ends = np.cumsum(size)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array([tokens[b - n:b].tobytes() for n, b in zip(size, ends)], pa.binary())],
                ["doc_id", "tokens"])
    return sets


def _sketch_links(percent: int):
    share = percent / 100
    least = share * ORDERS - 5 * (ORDERS * share * (1 - share)) ** 0.5

    def linked(data):
        sketch = np.frombuffer(b"".join(data), np.uint8).reshape(-1, ORDERS)
        return lambda x, others: (sketch[others] == sketch[x]).sum(axis=1) >= least
    return linked


def _set_links(percent: int):
    def linked(data):
        size = np.array([len(x) // 8 for x in data])
        tokens = np.frombuffer(b"".join(data), np.uint64)
        starts = np.cumsum(size) - size

        def near(x, others):
            own = tokens[starts[x]:starts[x] + size[x]]
            hit = np.zeros(len(others), bool)
            may = np.flatnonzero(100 * np.minimum(size[others], size[x]) >= percent * np.maximum(size[others], size[x]))
            for i in may:
                o = others[i]
                theirs = tokens[starts[o]:starts[o] + size[o]]
                at = np.searchsorted(own, theirs)
                both = int((own[np.minimum(at, len(own) - 1)] == theirs).sum())
                hit[i] = 100 * both >= percent * (size[x] + size[o] - both)
            return hit
        return near
    return linked


def _branch(sets: DataFrame, percent: int) -> DataFrame:
    """Grow the trees to leaves (doc_id, node).

    A leaf is a node with few documents, or with few that differ from its smallest id: more branching would hardly divide
    the others, but part them from texts that are similar to one of them only.
    """
    token = lambda order: F.expr(f"substring(signature, 1 + 4 * pmod({order}, {ORDERS}), 4)")
    alike = F.expr(f"size(filter(sequence(1, {ORDERS}), i -> substring(sketch, i, 1) = substring(head, i, 1)))")
    rows = sets.withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1)))).select(
        "doc_id", "tree", F.xxhash64("tree", token("tree")).alias("node"))
    leaves = None
    depth, twice = 0, int(100 * (100 / percent - 1))
    while True:
        nodes = rows.groupBy("node").agg(F.count("*").alias("n"), F.min("doc_id").alias("least")).where("n > 1")
        rows = cut_lineage(rows.join(nodes, "node"))
        found = rows.where(F.col("n") <= linking.NODE_DOCS).select("doc_id", "node")
        leaves = found if leaves is None else leaves.union(found)
        large = rows.where(F.col("n") > linking.NODE_DOCS)
        if large.isEmpty():
            return leaves
        heads = large.where("doc_id = least").join(sets, "doc_id").select("node", F.col("sketch").alias("head"))
        large = large.join(sets, "doc_id")
        close = sent_if_small(cut_lineage(large.join(sent_if_small(cut_lineage(heads)), "node").groupBy("node").agg(
            F.count_if(100 * alike < percent * ORDERS).alias("apart")).where(F.col("apart") <= linking.NODE_DOCS).select("node")))
        leaves = leaves.union(rows.join(close, "node", "left_semi").select("doc_id", "node"))
        depth += 1
        if depth == ORDERS:  # hash orders come again, which parts no more pairs
            twice = 0
        step = F.when(F.pmod("node", F.lit(100)) < twice, F.array(F.lit(0), F.lit(8))).otherwise(F.array(F.lit(0)))
        rows = large.join(close, "node", "left_anti").withColumn("step", F.explode(step)).withColumn(
            "order", F.col("tree") + 17 * depth + F.col("step"))
        rows = rows.select("doc_id", "tree", F.xxhash64("node", "order", token("order")).alias("node"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80,
                    k: int = 5) -> DataFrame:
    """Per document: doc_id, n_shingles and component_id, the smallest id reachable over links.

    Two documents link when their sets of ``k``-word runs share ``percent`` or more of their union.
    """
    texts = ids_and_texts(docs, id_col, text_col)
    signed = cut_lineage(texts.mapInArrow(
        _signatures(k), "doc_id long, n_shingles long, sum1 long, sum2 long, signature binary, sketch binary"))
    same = ["n_shingles", "sum1", "sum2"]
    sets = cut_lineage(signed.where("n_shingles > 0").groupBy(*same).agg(
        F.min(F.struct("doc_id", "signature", "sketch")).alias("head")).select("head.*", *same))

    def full(members: DataFrame) -> DataFrame:
        ids = sent_if_small(members.select("doc_id").distinct())
        return texts.join(ids, "doc_id", "left_semi").mapInArrow(_sets(k), "doc_id long, tokens binary")

    leaves = _branch(sets, percent)
    groups = linked_components(leaves.withColumn("size", F.lit(0)), lambda _: sets.select("doc_id", "sketch"),
                                _sketch_links(percent))
    sized = groups.join(sets.select(F.col("doc_id").alias("id"), "n_shingles"), "id")
    total = sized.groupBy("component").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("total"))
    groups = cut_lineage(sized.join(total, "component").select(
        F.col("id").alias("doc_id"), F.col("component").alias("node"), F.col("n_shingles").alias("size"),
        ((F.col("n") <= linking.NODE_DOCS) & (F.col("total") <= linking.NODE_SIZE)).alias("small")))

    members = groups.where("small").select("doc_id", "node", "size")
    large = groups.where("not small").select("doc_id", F.col("node").alias("group"), "size")
    if not large.isEmpty():  # such a group is checked node by node instead
        members = members.union(leaves.join(large, "doc_id").select(
            "doc_id", F.xxhash64("group", "node").alias("node"), "size"))
    linked = linked_components(members, full, _set_links(percent))

    by_set = sets.join(linked, sets["doc_id"] == linked["id"], "left").select(
        *same, F.coalesce("component", "doc_id").alias("component_id"))
    return signed.join(by_set, same, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` whose document has the smallest id of its group."""
    kept = near_duplicates(docs, id_col, text_col, **options).where("doc_id = component_id")
    return docs.join(kept.select(F.col("doc_id").alias(id_col)).distinct(), id_col, "left_semi").select(docs.columns)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85% or more of their five-word runs, and which one stays."""
    found = near_duplicates(read_documents(spark, data_dir), percent=85)
    return found.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
