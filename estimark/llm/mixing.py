"""Mix sources to target weights with Sainte-Lague apportionment.

The mix has as many words as the corpus.  It is cut into blocks of equally many
words, which go to the sources one by one by the highest quotient of target and
blocks held.  Each source's blocks are apportioned in the same way to its shards
(hash groups of documents), and each shard fills its quota from its documents in
a seeded order, starting again when all are used.  Only (id, source, size) rows
are shuffled, and the driver sees one row per source and per shard, of which
there are at most about ``2 * MAX_SHARDS`` more than sources.

Defined results: null and empty texts have no words and are never taken; a null
source is a source of its own, ordered last; a row without an id is left out; an
empty table gives an empty mix; repeated rows share their id's place in the order.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from estimark.llm.batches import cut_lineage, flatten, ids_and_texts, read_documents, slices, word_starts

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
BLOCK_WORDS = 32
MIN_SHARD_DOCS = 200
MAX_SHARDS = 2000
#: Up to this many sources, their targets are sent to every task; more are joined by shuffling.
SENT_ROWS = 100_000


def _sizes(batches):
    for part in slices(batches):
        n_words = word_starts(*flatten(part.column(1)))[2]
        yield pa.RecordBatch.from_arrays([part.column(0), part.column(2), pa.array(n_words, pa.int64())],
                                         ["doc_id", "source", "size"])


def apportion(weights: list[float], seats: int) -> list[int]:
    """Sainte-Lague: every seat goes to the highest ``weight / (2 * held + 1)``; ties go to the first."""
    total = float(sum(weights))
    if total <= 0:
        return [0] * len(weights)
    held = [int(w * seats / total + 0.5) for w in weights]
    missing = seats - sum(held)
    if missing > 0:
        queue = [(-w / (2 * h + 1), i) for i, (w, h) in enumerate(zip(weights, held)) if w > 0]
        heapq.heapify(queue)
        for _ in range(missing):
            i = queue[0][1]
            held[i] += 1
            heapq.heapreplace(queue, (-weights[i] / (2 * held[i] + 1), i))
    elif missing < 0:
        queue = [(w / (2 * h - 1), -i) for i, (w, h) in enumerate(zip(weights, held)) if h > 0]
        heapq.heapify(queue)
        for _ in range(-missing):
            i = -heapq.heappop(queue)[1]
            held[i] -= 1
            if held[i]:
                heapq.heappush(queue, (weights[i] / (2 * held[i] - 1), -i))
    return held


def source_targets(sizes: list[int], weights: list[float], max_repeats: float = MAX_REPEATS) -> list[float]:
    """Share all words by weight; no target exceeds ``max_repeats`` times its source's size."""
    targets, free, left = [0.0] * len(sizes), list(range(len(sizes))), float(sum(sizes))
    while free:
        unit = left / sum(weights[i] for i in free)
        full = [i for i in free if unit * weights[i] > max_repeats * sizes[i]]
        for i in full or free:
            targets[i] = float(max_repeats * sizes[i]) if full else unit * weights[i]
        if not full:
            break
        left -= sum(targets[i] for i in full)
        free = [i for i in free if i not in set(full)]
    return targets


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS,
                block_words: int = BLOCK_WORDS, seed: int = 0) -> DataFrame:
    """Per document: doc_id, size, source_size, target (its source's), taken (its words in the mix, with repeats).

    Sources in code-point order, null last, take the ``weights`` in turn.
    """
    spark = docs.sparkSession
    sized = cut_lineage(
        ids_and_texts(docs, id_col, text_col, F.col(source_col).cast("string").alias("source"))
        .mapInArrow(_sizes, "doc_id long, source string, size long")
        .withColumn("key", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))))
    sources = sized.groupBy("key").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    sources.sort(key=lambda r: (r["key"] == "", r["key"]))
    sizes = [r["size"] for r in sources]
    targets = source_targets(sizes, [weights[i % len(weights)] for i in range(len(sources))], max_repeats)
    per_shard = max(MIN_SHARD_DOCS, sum(r["n"] for r in sources) // MAX_SHARDS)
    plan = spark.createDataFrame([(r["key"], r["size"], t, -(-r["n"] // per_shard))
                                  for r, t in zip(sources, targets)],
                                 "key string, source_size long, target double, shards long")
    order = F.xxhash64("doc_id", F.lit(seed))
    if len(sources) <= SENT_ROWS:
        plan = F.broadcast(plan)
    dealt = sized.join(plan, "key").withColumn("place", order).withColumn(
        "shard", F.pmod(F.xxhash64("place"), F.col("shards")))
    shards = {}
    for r in dealt.groupBy("key", "shard").agg(F.sum("size").alias("size")).orderBy("key", "shard").collect():
        shards.setdefault(r["key"], []).append((r["shard"], r["size"]))
    quotas = []
    for r, blocks in zip(sources, apportion(targets, round(sum(sizes) / block_words))):
        own = shards[r["key"]]
        quotas += [(r["key"], shard, size, min(q * block_words, max_repeats * size))
                   for (shard, size), q in zip(own, apportion([size for _, size in own], blocks))]
    quotas = spark.createDataFrame(quotas, "key string, shard long, shard_size long, quota long")
    if len(sources) <= SENT_ROWS:
        quotas = F.broadcast(quotas)
    before = F.sum("size").over(W.partitionBy("key", "shard").orderBy("place", "doc_id")
                                .rowsBetween(W.unboundedPreceding, 0)) - F.col("size")
    rest = F.col("quota") % F.greatest("shard_size", F.lit(1)) - F.col("before")
    taken = (F.floor(F.col("quota") / F.greatest("shard_size", F.lit(1))) * F.col("size")
             + F.least(F.greatest(rest, F.lit(0)), "size"))
    return (dealt.join(quotas, ["key", "shard"]).withColumn("before", before)
            .select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken")))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    source_col: str = "source", **options) -> DataFrame:
    """The mix as whole documents: each row of ``docs`` as often as the mix takes it, to the nearest whole time."""
    mix = mix_sources(docs, id_col, text_col, source_col, **options)
    times = F.floor(F.col("taken") / F.col("size") + 0.5).cast("int")
    chosen = (mix.where("size > 0").groupBy("doc_id").agg(F.max(times).alias("_times")).where("_times > 0")
              .select(F.col("doc_id").alias("_mixed_id"), F.explode(F.sequence(F.lit(1), "_times"))).drop("col"))
    return docs.join(chosen, F.col(id_col) == F.col("_mixed_id")).select([docs[c] for c in docs.columns])


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the standard mix takes."""
    return mix_sources(read_documents(spark, data_dir))
