"""Byte-level BPE over a whole corpus, encoding each distinct word once.

Texts are split into words by the tokenizer's pattern.  A block of documents
keeps its word order as compressed numbers and sends its distinct words to
places chosen by the word's hash, where words of all blocks meet and each is
encoded once.  Their ids travel back to the block, which puts them in order.
Word order and words are shuffled in compressed form, so the exchange stays
below the size of the compressed corpus.  Decoding looks up each id's bytes.

Defined results: null and empty texts have no ids; a row without an id is left
out; repeated rows are encoded like any others; an empty table gives an empty
result.  Texts that look like special tokens are ordinary text.
"""

from __future__ import annotations

import base64
import os
from collections import defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
import regex
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estimark.llm.batches import BYTE_CODES, flatten, ids_and_texts, mix, powers, read_documents, slices

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
BLOCK_BYTES = 8 << 20
#: Distinct words whose ids one task remembers before it starts afresh.
REMEMBERED_WORDS = 1_000_000

#: Ids that are decoded at a time, about; a longer text is decoded in one go.
DECODED_IDS = 1 << 18

_ROWS = "place int, block long, bucket int, payload binary"
_NAMES = ["place", "block", "bucket", "payload"]


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file of base64 token and rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _pack(*arrays: np.ndarray) -> bytes:
    """Arrays of non-negative integers as compressed byte planes."""
    out = [np.array([len(arrays), *map(len, arrays)], np.uint32).tobytes()]
    out += [a.astype(np.uint32).view(np.uint8).reshape(-1, 4).T.tobytes() for a in arrays]
    return zstandard.compress(b"".join(out), 9)


def _unpack(payload: bytes) -> list[np.ndarray]:
    raw = np.frombuffer(zstandard.decompress(payload), np.uint8)
    n = int(raw[:4].view(np.uint32)[0])
    sizes, at, out = raw[4:4 + 4 * n].view(np.uint32).tolist(), 4 + 4 * n, []
    for size in sizes:
        out.append(np.ascontiguousarray(raw[at:at + 4 * size].reshape(4, size).T).view(np.uint32).ravel())
        at += 4 * size
    return out


def _split(buckets: int):
    """Blocks of documents to one row of word order (bucket -1) and rows of distinct words by hash."""
    def blocks(batches):
        find, task = regex.compile(PATTERN).findall, TaskContext.get().partitionId()
        for number, part in enumerate(slices(batches, max_bytes=BLOCK_BYTES)):
            block, known = task << 32 | number, defaultdict(count().__next__)
            order = [np.fromiter(map(known.__getitem__, find(text or "")), np.uint32)
                     for text in part.column(1).to_pylist()]
            ids = part.column(0).to_numpy().view(np.uint32)
            sizes, order = np.array([len(x) for x in order]), np.concatenate(order)
            frequent = np.argsort(-np.bincount(order, minlength=len(known)), kind="stable")  # low numbers pack best
            number = np.empty(len(known), np.uint32)
            number[frequent] = np.arange(len(known))
            order = number[order]
            rows = [(block % buckets, block, -1, _pack(ids, sizes, np.minimum(order, 255), order[order >= 255]))]
            if known:
                words = pa.array(known, pa.large_string()).take(pa.array(frequent))
                flat, bounds = flatten(words)
                size = np.diff(bounds)
                place = np.arange(len(flat)) - np.repeat(bounds[:-1], size)
                codes = BYTE_CODES[flat] * powers(0xD6E8FEB86659FD93, int(size.max()))[place]
                bucket = (mix(np.add.reduceat(codes, bounds[:-1])) % np.uint64(buckets)).astype(np.int64)
                by_bucket = np.argsort(bucket, kind="stable")
                cuts = np.flatnonzero(np.diff(bucket[by_bucket])) + 1
                for own in np.split(by_bucket, cuts):
                    text, at = flatten(words.take(pa.array(own)))
                    rows.append((int(bucket[own[0]]), block, int(bucket[own[0]]),
                                 _pack(np.diff(own, prepend=0), np.diff(at), text)))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], schema=_schema())
    return blocks


def _schema() -> pa.Schema:
    return pa.schema(list(zip(_NAMES, [pa.int32(), pa.int64(), pa.int32(), pa.binary()])))


def _encode(ranks):
    """Rows of distinct words to rows of their ids; rows of word order pass."""
    def encoded(batches):
        piece = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks.value,
                                  special_tokens={})._encode_single_piece
        known: dict[bytes, list[int]] = {}
        for batch in batches:
            payloads = []
            for bucket, payload in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                if bucket >= 0:
                    numbers, sizes, text = _unpack(payload)
                    text, ends = text.astype(np.uint8).tobytes(), np.cumsum(sizes).tolist()
                    if len(known) > REMEMBERED_WORDS:
                        known = {}
                    ids = []
                    for a, b in zip([0, *ends], ends):
                        word = text[a:b]
                        if (found := known.get(word)) is None:
                            found = known[word] = piece(word)
                        ids.append(found)
                    payload = _pack(numbers, np.fromiter(map(len, ids), np.uint32),
                                    np.fromiter((x for y in ids for x in y), np.uint32))
                payloads.append(payload)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(payloads, pa.binary())], schema=_schema())
    return encoded


def _assemble(batches):
    """Blocks sorted by bucket to the ids of their documents."""
    block, rows = None, []
    for batch in batches:
        for key, payload in zip(batch.column(1).to_pylist(), batch.column(3).to_pylist()):
            if key != block and rows:
                yield from _documents(rows)
                rows = []
            block = key
            rows.append(payload)
    if rows:
        yield from _documents(rows)


def _documents(rows: list[bytes]):
    ids, n_words, order, rare = _unpack(rows[0])
    order[order == 255] = rare
    found = [_unpack(x) for x in rows[1:]]
    number = np.concatenate([np.zeros(0, np.int64), *(np.cumsum(x[0], dtype=np.int64) for x in found)])
    size, start = np.zeros(len(number), np.int64), np.zeros(len(number), np.int64)
    if len(number):
        sizes = np.concatenate([x[1] for x in found]).astype(np.int64)
        size[number], start[number] = sizes, np.cumsum(sizes) - sizes
    tokens = np.concatenate([np.zeros(0, np.uint32), *(x[2] for x in found)]).astype(np.int32)
    doc_ids, ends = ids.view(np.int64), np.cumsum(n_words, dtype=np.int64)
    for a in range(0, len(doc_ids), 256):  # bounded output batches
        b = min(a + 256, len(doc_ids))
        words = order[(ends[a] - n_words[a]):ends[b - 1]]
        each = size[words]
        total = np.concatenate([[0], np.cumsum(each)])
        own = tokens[np.repeat(start[words] - total[:-1], each) + np.arange(total[-1])]
        bounds = total[np.concatenate([[0], np.cumsum(n_words[a:b], dtype=np.int64)])]
        yield pa.RecordBatch.from_arrays(
            [pa.array(doc_ids[a:b]), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(own))],
            ["doc_id", "ids"])


def encode(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id and its token ids."""
    spark = docs.sparkSession
    ranks = spark.sparkContext.broadcast(read_ranks(rank_file))
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (ids_and_texts(docs, id_col, text_col).mapInArrow(_split(buckets), _ROWS)
            .repartition(buckets, "place").mapInArrow(_encode(ranks), _ROWS)
            .repartition(buckets, "block").sortWithinPartitions("block", "bucket")
            .mapInArrow(_assemble, "doc_id long, ids array<int>"))


def decode(encoded: DataFrame, rank_file: str) -> DataFrame:
    """One row per row of ``encoded`` (doc_id, ids): doc_id, ids and the bytes they stand for."""
    ranks = read_ranks(rank_file)
    size = np.zeros(max(ranks.values()) + 1, np.int64)
    for token, rank in ranks.items():
        size[rank] = len(token)
    start = np.cumsum(size) - size
    text = np.frombuffer(b"".join(sorted(ranks, key=ranks.get)), np.uint8)
    table = encoded.sparkSession.sparkContext.broadcast((text, start, size))

    def decoded(batches):
        text, start, size = table.value
        for batch in slices(batches, "ids", DECODED_IDS):
            lists = batch.column(1)
            ids = lists.flatten().to_numpy()
            ends = np.concatenate([[0], np.cumsum(size[ids])])
            data = text[np.repeat(start[ids] - ends[:-1], size[ids]) + np.arange(ends[-1])]
            n_ids = np.concatenate([[0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy())])
            bounds = ends[n_ids].astype(np.int32)
            data = pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(bounds), pa.py_buffer(data)])
            yield pa.RecordBatch.from_arrays([*batch.columns, data], ["doc_id", "ids", "data"])
    return encoded.select("doc_id", "ids").mapInArrow(decoded, "doc_id long, ids array<int>, data binary")


def token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document with digests of its ids and of the text decoded from them.

    ``tokenizer_dir`` defaults to the folder named by the environment variable TOKENIZER_DIR.
    """
    rank_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    both = decode(encode(read_documents(spark, data_dir), rank_file), rank_file)
    listed = F.array_join(F.col("ids").cast("array<string>"), " ")
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"),
                       F.sha2("data", 256).alias("decoded_sha256"))
