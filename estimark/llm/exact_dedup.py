"""Exact duplicates by a tree merge of sorted digest runs.

Every input partition turns its texts into one run of (digest, best id, copies)
sorted by digest.  Runs then merge in rounds: each round sends the runs of
``fan_in`` neighbours to common places by digest, merges them in order and keeps
one record per digest, so a text repeated a billion times shrinks to one record
per run before the first exchange.  Texts never travel, only their digests.

Defined results: a null text equals an empty one; texts are compared after
folding A-Z to a-z and nothing else; rows that repeat an id with the same text
are copies of one document; a row without an id is left out; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estimark.llm.batches import cut_lineage, ids_and_texts, read_documents

_RUN = "run int, digest binary, n_bytes long, best long, copies long"


def _digests(batches):
    for batch in batches:
        texts = pc.fill_null(batch.column(1), "").cast(pa.binary())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([hashlib.sha256(t.lower()).digest() for t in texts.to_pylist()], pa.binary()),
             pc.binary_length(texts).cast(pa.int64())], ["doc_id", "digest", "n_bytes"])


def _merge(largest: bool):
    """One pass over sorted runs that keeps a record per (run, digest, length)."""
    best = np.maximum if largest else np.minimum

    def merged(batches):
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            digest = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint64).reshape(-1, 4)
            run, length, ids, copies = (batch.column(i).to_numpy().astype(np.int64) for i in (0, 2, 3, 4))
            rows = np.column_stack([run.view(np.uint64), digest, length.view(np.uint64), ids.view(np.uint64),
                                    copies.view(np.uint64)])
            rows = rows if held is None else np.concatenate([held, rows])
            starts = np.flatnonzero(np.append(True, (rows[1:, :6] != rows[:-1, :6]).any(axis=1)))
            out = rows[starts]
            out[:, 6] = best.reduceat(rows[:, 6].view(np.int64), starts).view(np.uint64)
            out[:, 7] = np.add.reduceat(rows[:, 7], starts)
            held = out[-1:]
            yield _records(out[:-1])
        if held is not None:
            yield _records(held)
    return merged


def _records(rows: np.ndarray) -> pa.RecordBatch:
    digests = np.ascontiguousarray(rows[:, 1:5]).tobytes()
    return pa.RecordBatch.from_arrays(
        [pa.array(rows[:, 0].astype(np.int32)), pa.array([digests[i:i + 32] for i in range(0, len(digests), 32)], pa.binary()),
         *(pa.array(np.ascontiguousarray(rows[:, i]).view(np.int64)) for i in (5, 6, 7))],
        ["run", "digest", "n_bytes", "best", "copies"])


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     keep: str = "smallest", fan_in: int = 16) -> DataFrame:
    """One row per input row: doc_id, digest, n_bytes, keep_id, group_size.

    ``keep`` names the id that represents equal texts, ``smallest`` or ``largest``.
    """
    rows = cut_lineage(ids_and_texts(docs, id_col, text_col).mapInArrow(_digests, "doc_id long, digest binary, n_bytes long"))
    order = ["run", "digest", "n_bytes"]
    merge = _merge(keep == "largest")
    runs = rows.select(F.spark_partition_id().alias("run"), "digest", "n_bytes", F.col("doc_id").alias("best"),
                       F.lit(1).cast("long").alias("copies"))
    runs = runs.sortWithinPartitions(*order).mapInArrow(merge, _RUN)
    for _ in range(max(1, math.ceil(math.log(max(2, rows.rdd.getNumPartitions()), fan_in)))):
        runs = (runs.withColumn("run", F.floor(F.col("run") / fan_in).cast("int"))
                .repartition("run", "digest").sortWithinPartitions(*order).mapInArrow(merge, _RUN))
    kept = runs.select("digest", "n_bytes", F.col("best").alias("keep_id"), F.col("copies").alias("group_size"))
    return rows.join(kept, ["digest", "n_bytes"])


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          keep: str = "smallest") -> DataFrame:
    """The rows of ``docs`` whose document represents its text, one row per id."""
    groups = exact_duplicates(docs, id_col, text_col, keep)
    kept = groups.where("doc_id = keep_id").select(F.col("doc_id").alias(id_col)).distinct()
    return docs.join(kept, id_col, "left_semi").dropDuplicates([id_col]).select(docs.columns)


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of every group of equal texts; the latest id wins."""
    found = exact_duplicates(read_documents(spark, data_dir), keep="largest")
    return found.select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
                        F.lower(F.hex("digest")).alias("text_sha256"))
