"""Remove long byte strings that occur more than once, by prefix-free parsing.

A suffix array of the corpus would put equal strings side by side, but has an
entry for every byte.  Parsing makes it small: triggers, chosen by a rolling hash
of the bytes that follow, cut every text into phrases whose borders depend on
nothing else, so equal passages are parsed alike wherever they stand.  All
suffixes that start in one phrase share its trigger and the string around it.

1. Phrases with their context are sorted by the string that all their suffixes
   share, then by all they cover.  Neighbours that agree throughout repeat as a
   whole; this settles nearly all of a repetitive corpus, one row a phrase.
2. Phrases that share only a part with their neighbours are compared suffix by
   suffix, each known by its distance to the trigger.

Only equality of the first ``length`` bytes matters, so strings are ordered by
64-bit fingerprints of their bytes instead of the alphabet.  No row depends on
how often a string occurs, and no group of equal strings is multiplied out.

Defined results: strings never cross texts; null and empty texts, and those
shorter than ``length``, lose nothing; a text whose row is repeated repeats as a
whole; an id names one text; rows without an id are left out; an empty table
gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estimark.llm.batches import BYTE_CODES, flatten, ids_and_texts, mix, powers, read_documents, slices

LENGTH = 400
#: Bytes that the rolling hash of a trigger covers.
TRIGGER = 16
#: Suffixes of a phrase that are compared in one row.
LANES = 16
#: Phrases that share their string with more than this many others are compared by one row per different suffix.
COMMON = 2000
#: Such rows that are written at once.
ROWS = 1 << 16

_BASE = 0xD6E8FEB86659FD93
_PLACE = np.uint64(2 ** 30 - 1)


class Rolling:
    """Fingerprints of any substring of some bytes, from prefix sums."""

    up, down = powers(_BASE, 1 << 20), powers(pow(_BASE, -1, 2 ** 64), 1 << 20)

    def __init__(self, flat: np.ndarray):
        if len(flat) > len(Rolling.up):
            Rolling.up, Rolling.down = (powers(b, 2 * len(flat)) for b in (_BASE, pow(_BASE, -1, 2 ** 64)))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_CODES[flat] * self.up[:len(flat)])])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start])


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` neighbours."""
    padded = np.full(-(-len(x) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(x)] = x
    rows = padded.reshape(-1, width)
    before = np.minimum.accumulate(rows, axis=1).ravel()
    after = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(after[:len(x) - width + 1], before[width - 1:len(x)])


def phrases(flat: np.ndarray, bounds: np.ndarray, length: int) -> list[np.ndarray]:
    """Per phrase: text, first and last start of its suffixes, trigger, and hashes of what they share and cover.

    The trigger of a suffix is the place with the smallest hash in the first half of its ``length`` bytes.
    """
    size = np.diff(bounds)
    if not (size >= length).any():
        return [np.zeros(0, np.int64)] * 4 + [np.zeros(0, np.uint64)] * 2
    width = length // 2
    rolling, at = Rolling(flat), np.arange(len(flat) - TRIGGER + 1)
    order = rolling.of(at, at + TRIGGER) >> np.uint64(30) << np.uint64(30) | (_PLACE - at.astype(np.uint64))
    trigger = (_PLACE - (sliding_min(order, width) & _PLACE)).astype(np.int64)
    text = np.repeat(np.arange(len(size)), np.maximum(size - length + 1, 0))
    n = np.maximum(size - length + 1, 0)
    start = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + bounds[text]
    trigger = trigger[start]
    new = np.flatnonzero(np.append(True, (trigger[1:] != trigger[:-1]) | (text[1:] != text[:-1])))
    first, last = start[new], start[np.append(new[1:], len(start)) - 1]
    text, trigger = text[new], trigger[new]
    shared = rolling.of(trigger, trigger + length - width + 1)
    covered = rolling.of(first, last + length) ^ mix((trigger - first).astype(np.uint64))
    return [text, first - bounds[text], last - bounds[text], trigger - bounds[text], shared, covered]


def _parse(length: int):
    """Texts to phrases.

    Phrases that repeat nearby are ``known`` to, and only the first of them goes to the place where others with its
    shared string meet; the rest are spread, so that a very common string fills no task.
    """
    def parsed(batches):
        for part in slices(batches):
            text, first, last, trigger, shared, covered = phrases(*flatten(part.column(1)), length)
            doc_id = part.column(0).to_numpy()[text]
            code = mix(shared + mix(covered))
            _, head, inverse, times = np.unique(code, return_index=True, return_inverse=True, return_counts=True)
            place = mix(doc_id.view(np.uint64) + mix(first.view(np.uint64)))
            place[head] = shared[head]
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_id), *(pa.array(x.astype(np.int32)) for x in (first, last, trigger)),
                 *(pa.array(x.view(np.int64)) for x in (shared, covered, place)), pa.array(times[inverse] > 1)],
                ["doc_id", "first", "last", "trigger", "shared", "covered", "place", "known"])
    return parsed


def _neighbours(batches):
    """Sorted phrases to those that share something: ``whole`` ones repeat, ``open`` ones need a closer look at suffixes."""
    def judged(table: pa.Table, before: bool, after: bool) -> pa.RecordBatch:
        """``before`` and ``after``: the first and last row are known neighbours, already or not yet judged."""
        shared, covered = (table.column(c).to_numpy() for c in ("shared", "covered"))
        same = shared[1:] == shared[:-1]
        equal = same & (covered[1:] == covered[:-1])
        whole = np.append(False, equal) | np.append(equal, False) | table.column("known").to_numpy()
        differs = np.append(False, same & ~equal) | np.append(same & ~equal, False)
        keep = np.flatnonzero((whole | differs)[int(before):len(whole) - int(after)]) + int(before)
        out = table.take(pa.array(keep)).combine_chunks()
        columns = [out.column(c).combine_chunks() for c in ("doc_id", "first", "last", "trigger", "shared")]
        return pa.RecordBatch.from_arrays([*columns, pa.array(whole[keep]), pa.array(differs[keep])],
                                          ["doc_id", "first", "last", "trigger", "shared", "whole", "open"])
    held, before = None, False
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        table = table if held is None else pa.concat_tables([held, table])
        if table.num_rows > 1 + before:
            yield judged(table, before, True)
            held, before = table.slice(table.num_rows - 2), True
        else:
            held = table
    if held is not None:
        yield judged(held, before, False)


def _lane_rows(key: np.ndarray, doc_id: np.ndarray, start: np.ndarray, lanes: np.ndarray) -> pa.RecordBatch:
    raw, step = lanes.tobytes(), 8 * LANES
    return pa.RecordBatch.from_arrays(
        [pa.array(key.view(np.int64)), pa.array(doc_id), pa.array(start.astype(np.int32)),
         pa.array([raw[i:i + step] for i in range(0, len(raw), step)], pa.binary())],
        ["key", "doc_id", "start", "lanes"])


def _suffixes(length: int):
    """Texts with their open phrases to rows of up to ``LANES`` suffix hashes at equal distances from the trigger.

    Rows of ``common`` phrases meet only those of nearby texts.  Each of their different suffixes also gets a row of its
    own, once for all these texts, which meets equal suffixes from elsewhere, so that a very common string fills no task.
    """
    def suffixes(batches):
        for part in slices(batches):
            flat, bounds = flatten(part.column(1))
            lists = part.column(2)
            of_text = np.repeat(np.arange(part.num_rows), lists.value_lengths().to_numpy())
            first, last, trigger, shared, common = (x.to_numpy(zero_copy_only=False) for x in lists.flatten().flatten())
            n = (last - first + 1).astype(np.int64)
            phrase = np.repeat(np.arange(len(n)), n)
            start = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + first[phrase]
            at = start + bounds[of_text[phrase]]
            hashes = Rolling(flat).of(at, at + length) | np.uint64(1)
            away = trigger[phrase] - start
            row = phrase * 2 ** 32 + away // LANES
            rows, inverse = np.unique(row, return_inverse=True)
            lanes = np.zeros((len(rows), LANES), np.uint64)
            lanes[inverse, away % LANES] = hashes
            own, group = rows >> 32, (rows & (2 ** 32 - 1))
            key = mix(shared[own].view(np.uint64) + group.astype(np.uint64))
            doc_id = part.column(0).to_numpy()[of_text]
            single = np.flatnonzero(common[phrase])
            code = mix(hashes[single] + mix(key[inverse[single]] + (away[single] % LANES).astype(np.uint64)))
            code, head = np.unique(code, return_index=True)
            single = single[head]
            for i in range(0, len(single), ROWS):
                some = single[i:i + ROWS]
                alone = np.zeros((len(some), LANES), np.uint64)
                alone[:, 0] = hashes[some]
                yield _lane_rows(code[i:i + ROWS], doc_id[phrase[some]], start[some], alone)
            key[common[own]] = mix(key[common[own]] + mix(doc_id[:1].view(np.uint64)))
            yield _lane_rows(key, doc_id[own], trigger[own] - group * LANES, lanes)
    return suffixes


def _repeated(batches):
    """Rows sorted by key to the runs of suffix starts whose hash occurs twice."""
    def runs(table: pa.Table) -> pa.RecordBatch:
        key, doc_id, start = (table.column(c).to_numpy() for c in ("key", "doc_id", "start"))
        lanes = np.frombuffer(b"".join(table.column("lanes").to_pylist()), np.uint64).reshape(-1, LANES)
        row, lane = np.nonzero(lanes[:, ::-1])
        lane = LANES - 1 - lane  # starts ascend
        code = mix(lanes[row, lane] + mix(key[row].view(np.uint64) + lane.astype(np.uint64)))
        order = np.argsort(code)
        same = code[order][1:] == code[order][:-1]
        twice = np.zeros(len(code), bool)
        twice[order] = np.append(False, same) | np.append(same, False)
        row, at = row[twice], (start[row] - lane)[twice]
        new = np.append(True, (row[1:] != row[:-1]) | (at[1:] != at[:-1] + 1))[:len(row)]
        head = np.flatnonzero(new)
        tail = np.append(head[1:], len(row))[:len(head)] - 1
        return pa.RecordBatch.from_arrays([pa.array(doc_id[row[head]]), pa.array(at[head].astype(np.int32)),
                                           pa.array(at[tail].astype(np.int32))], ["doc_id", "first", "last"])
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(0).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))  # the last key may go on in the next batch
        if cut or (held and held[0].column(0)[0].as_py() != keys[0]):
            yield runs(pa.Table.from_batches([*held, batch.slice(0, cut)]))
            held = []
        held.append(batch.slice(cut))
    if held:
        yield runs(pa.Table.from_batches(held))


def _cut(length: int):
    """Texts with their repeated starts to what is left of them."""
    def cut(batches):
        for part in slices(batches):
            flat, bounds = flatten(part.column(1))
            lists, n = part.column(2), part.num_rows
            of_text = np.repeat(np.arange(n), lists.value_lengths().fill_null(0).to_numpy())
            first, last = (x.to_numpy().astype(np.int64) for x in lists.flatten().flatten())
            edge = np.zeros(len(flat) + 1, np.int64)
            np.add.at(edge, first + bounds[of_text], 1)
            np.add.at(edge, last + bounds[of_text] + length, -1)
            gone = np.cumsum(edge)[:-1] > 0
            opens = gone.copy()
            opens[1:] &= ~gone[:-1]
            heads = bounds[:-1][np.diff(bounds) > 0]
            opens[heads] = gone[heads]
            total, spans = (np.concatenate([[0], np.cumsum(x)])[bounds] for x in (gone, opens))
            left, ends = flat[~gone].tobytes(), (bounds - total).tolist()
            yield pa.RecordBatch.from_arrays(
                [part.column(0), *(pa.array(np.diff(x).astype(np.int64)) for x in (bounds, total, spans)),
                 pa.array([left[a:b] for a, b in zip(ends[:-1], ends[1:])], pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])
    return cut


def judged_phrases(texts: DataFrame, length: int) -> DataFrame:
    """Phrases of (doc_id, text) that repeat as a ``whole`` or are ``open``: they share a part with another."""
    return (texts.mapInArrow(_parse(length), "doc_id long, first int, last int, trigger int, shared long, covered long, "
                                             "place long, known boolean")
            .repartition("place").sortWithinPartitions("shared", "covered")
            .mapInArrow(_neighbours, "doc_id long, first int, last int, trigger int, shared long, whole boolean, "
                                     "open boolean"))


def open_suffixes(by_id: DataFrame, judged: DataFrame, length: int) -> DataFrame:
    """Suffix hashes of the open phrases; equal suffixes that repeat have a ``key`` in common."""
    phrases = judged.where("open")
    common = phrases.groupBy("shared").count().where(F.col("count") > COMMON).select("shared", F.lit(True).alias("common"))
    closer = phrases.join(common, "shared", "left").repartition("doc_id").groupBy("doc_id").agg(
        F.collect_list(F.struct("first", "last", "trigger", "shared", F.coalesce("common", F.lit(False)).alias("common")))
        .alias("phrases"))
    return by_id.join(closer.hint("merge"), "doc_id").mapInArrow(
        _suffixes(length), "key long, doc_id long, start int, lanes binary")


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, n_spans and the ``kept`` bytes.

    Removes every byte of every ``length``-byte string that starts at more than one place of the corpus.
    """
    texts = ids_and_texts(docs, id_col, text_col).withColumn("text", F.coalesce("text", F.lit("")))
    judged, by_id = judged_phrases(texts, length), texts.repartition("doc_id")
    suffixes = (open_suffixes(by_id, judged, length).repartition("key").sortWithinPartitions("key")
                .mapInArrow(_repeated, "doc_id long, first int, last int"))
    starts = judged.where("whole").select("doc_id", "first", "last").repartition("doc_id").union(suffixes)
    starts = starts.groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("starts"))
    return by_id.join(starts.hint("merge"), "doc_id", "left").mapInArrow(
        _cut(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the strings of 400 bytes that occur more than once."""
    return remove_repeats(read_documents(spark, data_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
