"""Connected components of links inside nodes, which are groups of documents that may be similar.

Nodes may have any size and overlap.  What is too large for one task is compared in
blocks, first with its smallest id, then whatever is not yet connected with all the
rest.  No pair list is ever written: each block yields at most one link per member.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estimark.llm.batches import cut_lineage
from estimark.llm.components import connected_components

#: Larger nodes are compared in blocks; a member may have a size of its own.
NODE_DOCS = 2000
NODE_SIZE = 4_000_000
#: Up to this many rows of ids and short keys are sent to every task; more are joined by shuffling.
SENT_ROWS = 500_000


def sent_if_small(df: DataFrame) -> DataFrame:
    """Broadcast ``df`` if it has few rows, whatever the size of the corpus; counts them first."""
    return F.broadcast(df) if df.count() <= SENT_ROWS else df


def _linked_groups(linked):
    """Rows (node, doc_id, data) sorted by node to links from each member to the smallest of its component.

    ``linked(data)`` prepares a node and returns a function that tells which of some members link to one.
    """
    def links(batches):
        node, ids, data = None, [], []
        for batch in batches:
            out = []
            for key, doc_id, x in zip(*(c.to_pylist() for c in batch.columns)):
                if key != node:
                    out += _components(ids, data, linked)
                    node, ids, data = key, [], []
                ids.append(doc_id)
                data.append(x)
            yield _links(out)
        yield _links(_components(ids, data, linked))
    return links


def _links(rows) -> pa.RecordBatch:
    a, b = zip(*rows) if rows else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _components(ids: list[int], data: list[bytes], linked) -> list[tuple[int, int]]:
    if len(ids) < 2:
        return []
    near, left, out = linked(data), np.arange(len(ids)), []
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        for x in queue:  # grows while it is read
            if not len(left):
                break
            hit = near(x, left)
            queue.extend(left[hit].tolist())
            left = left[~hit]
        members = [ids[i] for i in queue]
        head = min(members)
        out += [(i, head) for i in members if i != head]
    return out


def _by_node(members: DataFrame, data: DataFrame, linked) -> DataFrame:
    rows = members.join(data, "doc_id").toDF("doc_id", "node", "data").select("node", "doc_id", "data")
    return (rows.repartition("node").sortWithinPartitions("node", "doc_id")
            .mapInArrow(_linked_groups(linked), "a long, b long"))


def _blocks(n, total):
    """Number of blocks of which any two are small enough to be compared in one task."""
    return F.greatest(F.lit(1), F.ceil(2 * n / NODE_DOCS), F.ceil(2 * total / NODE_SIZE)).cast("int")


def _left_pairs(members: DataFrame, components: DataFrame) -> DataFrame:
    """Blocks (doc_id, node) that bring together what may still link two components of a node.

    Documents outside a node's largest component meet each other and all the rest.
    """
    rows = cut_lineage(members.join(components.withColumnRenamed("id", "doc_id"), "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id")))
    main = rows.groupBy("node", "component").agg(F.count("*").alias("n")).groupBy("node").agg(
        F.count("*").alias("parts"), F.max(F.struct("n", "component")).alias("most")).where("parts > 1").select(
        "node", F.col("most.component").alias("main"))
    rows = rows.join(sent_if_small(cut_lineage(main)), "node").withColumn("apart", F.col("component") != F.col("main"))
    count = lambda side: _blocks(F.count_if(side), F.sum(F.when(side, F.col("size")).otherwise(0)))
    sizes = rows.groupBy("node").agg(count(~F.col("apart")).alias("p"), count(F.col("apart")).alias("q"))
    return rows.join(sent_if_small(cut_lineage(sizes)), "node").withColumn(
        "own", F.expr("CAST(1 + pmod(xxhash64(doc_id), IF(apart, q, p)) AS int)")).select("doc_id", F.explode(F.expr("""
        IF(apart, concat(transform(sequence(1, p), i -> xxhash64(node, i, own)),
                         transform(filter(sequence(1, q), j -> j != own),
                                   j -> xxhash64(node, 'apart', least(j, own), greatest(j, own)))),
           transform(sequence(1, q), j -> xxhash64(node, own, j)))""")).alias("node"))


def linked_components(members: DataFrame, data, linked) -> DataFrame:
    """Components (id, component) of the links within nodes of any size.

    ``members`` has doc_id, node and size, and ``data`` gives what to compare for some of them.  Large nodes are cut into
    blocks that share the smallest id; then only what these leave unconnected is compared across blocks.
    """
    n, total = F.count("*"), F.sum("size")
    large = cut_lineage(members.groupBy("node").agg(
        F.min("doc_id").alias("least"), _blocks(n, total).alias("blocks"), n.alias("n"), total.alias("total")).where(
        (F.col("n") > NODE_DOCS) | (F.col("total") > NODE_SIZE)).select("node", "least", "blocks"))
    few = sent_if_small(large)
    blocks = members.join(few, "node", "left").select("doc_id", F.explode(F.expr("""
        CASE WHEN blocks IS NULL THEN array(node)
             WHEN doc_id = least THEN transform(sequence(1, blocks), i -> xxhash64(node, i))
             ELSE array(xxhash64(node, CAST(1 + pmod(xxhash64(doc_id), blocks) AS int))) END""")).alias("node"))
    found = cut_lineage(_by_node(blocks, data(blocks), linked))
    components = connected_components(found)
    if large.isEmpty():
        return components
    left = cut_lineage(_left_pairs(members.join(few, "node", "left_semi"), components))
    return components if left.isEmpty() else connected_components(found.union(_by_node(left, data(left), linked)))
