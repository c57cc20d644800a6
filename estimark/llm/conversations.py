"""Repair the structure of chat conversations with the cheapest edits.

A well-formed conversation is an optional system turn, then user and assistant
in turns.  Rows may be kept, get another role, be deleted, or have an empty turn
inserted before them.  The states between edits form a lattice of rows times roles;
a bidirectional Dijkstra search crosses it: one heap grows from the start, one from
the end, and once no shorter path can exist, all crossings of equal cost are
compared and the least sequence of edits wins.

Spark first reduces every row to two letters, its role and its fault, so that texts
don't take part in the search.  Conversations of up to ``PIECE`` rows are searched as
a whole.  Longer ones are cut into pieces that are searched side by side from every
role to every role, and then linked.  Texts are shuffled once, to apply the edits.

Defined results: null roles and texts count as one blank; rows without a turn come
first; rows of one turn are ordered by role, then text; equal rows are repetitions;
columns other than the four used are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import batched, chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from estimark.llm.batches import cut_lineage

#: Rows that are searched at once.
PIECE = 1000
RELABEL, DELETE, INSERT, UNFINISHED = 3, 4, 3, 3

START, SYSTEM, USER, ASSISTANT = range(4)
STATES = (START, SYSTEM, USER, ASSISTANT)
_AFTER = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
_REPLY = {s: ASSISTANT if s == USER else USER for s in STATES}
#: Edits that finish a conversation after its last row.
ENDS = ((START, 0, ""), (SYSTEM, 2 * INSERT, "II"), (USER, INSERT, "I"), (ASSISTANT, 0, ""))

_BLANKS = " \t\n\x0b\f\r"
_ORDER = ["turn", "role", "head", "digest"]


def _row_edits(role: str, fault: str) -> list[tuple[int, str, int, int]]:
    """Edits (state, letter, cost, next state) of one row; faults are ``.`` none, ``t`` truncated, ``b`` blank, ``d`` duplicate."""
    edits = [(s, "D", DELETE, s) for s in STATES]
    if fault in ".t":
        more = UNFINISHED if fault == "t" else 0
        edits += [(s, "R", RELABEL + more, _REPLY[s]) for s in STATES]
        edits += [(s, "K", more, after) for (s, r), after in _AFTER.items() if r == role]
    return edits


_EDITS = {role + fault: _row_edits(role, fault) for role in "sua-" for fault in ".tbd"}


class _Side:
    """One direction of the search: settled and open labels (cost, edits) of lattice nodes (row, state)."""

    def __init__(self, sign: int, settled: dict | None = None):
        self.heap, self.open, self.settled, self.sign = [], {}, settled or {}, sign

    def offer(self, node: tuple[int, int], cost: int, edits: str) -> None:
        if node not in self.settled and (cost, edits) < self.open.get(node, (cost + 1,)):
            self.open[node] = cost, edits
            heappush(self.heap, (cost, self.sign * node[0], node))

    def least(self) -> int | None:
        while self.heap and self.heap[0][2] in self.settled:
            heappop(self.heap)
        return self.heap[0][0] if self.heap else None

    def settle(self) -> tuple[int, int]:
        node = heappop(self.heap)[2]
        self.settled[node] = self.open.pop(node)
        return node


@lru_cache(1 << 16)
def cheapest_edits(roles: str, faults: str, entry: int = START,
                   ends: tuple[tuple[int, int, str], ...] = ENDS) -> tuple[int, str] | None:
    """Least (cost, edits) from ``entry`` to one of ``ends`` (state, further cost, further edits), or None without a path.

    Of edits at equal cost the least string wins.  Edits that cost nothing always lead to the next row, so settling nodes
    by cost, then row, completes every label before it is used.
    """
    n = len(roles)
    rows = [_EDITS[r + f] for r, f in zip(roles, faults)]
    out = lambda i, s: ([("I", INSERT, (i, _REPLY[s]))] + [(e, c, (i + 1, t)) for a, e, c, t in rows[i] if a == s]
                        if i < n else [])
    into = lambda i, t: ([("I", INSERT, (i, s)) for s in STATES if _REPLY[s] == t and i < n]
                         + [(e, c, (i - 1, s)) for s, e, c, b in rows[i - 1] if b == t] if i else
                         [("I", INSERT, (0, s)) for s in STATES if _REPLY[s] == t])
    ahead = _Side(1, {(0, entry): (0, "")})
    back = _Side(-1, {(n, s): (cost, edits) for s, cost, edits in ends})
    best, crossings = float("inf"), []

    def expand(node: tuple[int, int], forward: bool) -> None:
        nonlocal best
        here, there = (ahead, back) if forward else (back, ahead)
        cost, edits = here.settled[node]
        for letter, more, other in (out if forward else into)(*node):
            here.offer(other, cost + more, edits + letter if forward else letter + edits)
            if other in there.settled and cost + more + there.settled[other][0] <= best:
                far, rest = there.settled[other]
                best = cost + more + far
                crossings.append((best, edits + letter + rest if forward else rest + letter + edits))

    expand((0, entry), True)
    for node in list(back.settled):
        expand(node, False)
    while tops := [x for x in (ahead.least(), back.least()) if x is not None]:
        if sum(tops) > best:
            break
        forward = ahead.least() == min(tops)
        expand((ahead if forward else back).settle(), forward)
    return min(crossings, default=None)


def _marks(turns: DataFrame) -> DataFrame:
    """Per different row of a turn: its place in order and one letter per copy for role and fault."""
    rows = _rows(turns)
    end = F.rtrim("text", F.lit(_BLANKS))
    kind = F.when(end == "", "b").when(F.substring(end, -1, 1).isin(".", "!", "?"), ".").otherwise("t")
    rows = rows.withColumn("kind", kind).groupBy("conv_id", *_ORDER, "kind").agg(F.count("*").cast("int").alias("copies"))
    seen = F.row_number().over(W.partitionBy("conv_id", "role", "digest").orderBy(F.asc_nulls_first("turn"))) > 1
    initial = F.substring("role", 1, 1)
    return rows.withColumn("seen", seen).select(
        "conv_id", F.floor(F.col("turn") / PIECE).alias("block"), *_ORDER,
        F.repeat(F.when(initial.isin("s", "u", "a"), initial).otherwise("-"), F.col("copies")).alias("roles"),
        F.expr("""CASE WHEN kind = 'b' THEN repeat('b', copies) WHEN seen THEN repeat('d', copies)
                       ELSE concat(kind, repeat('d', copies - 1)) END""").alias("faults"))


def _rows(turns: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text").cast("string"), F.lit(" "))
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"),
                        F.coalesce(F.col("role").cast("string"), F.lit(" ")).alias("role"), text.alias("text"),
                        F.substring(text, 1, 32).alias("head"), F.unhex(F.md5(text)).alias("digest"))


_ARROW = {"int": pa.int32(), "long": pa.int64(), "string": pa.string(), "array<long>": pa.list_(pa.int64()),
          "array<string>": pa.list_(pa.string())}


def _map(df: DataFrame, rows: Callable[[Iterator[tuple]], Iterator[tuple]], **columns: str) -> DataFrame:
    """Apply ``rows`` to the tuples of every partition; the result has conv_id, as in ``df``, and ``columns``."""
    def mapped(batches):
        first = next(batches := iter(batches), None)
        if first is None:
            return
        names, types = ["conv_id", *columns], [first.schema.field(0).type, *(_ARROW[t] for t in columns.values())]
        tuples = (row for batch in chain([first], batches) for row in zip(*(c.to_pylist() for c in batch.columns)))
        for some in batched(rows(tuples), 500):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), types)], names)
    ids = df.schema["conv_id"].dataType.simpleString()
    return df.mapInArrow(mapped, ", ".join([f"conv_id {ids}", *(f"{n} {t}" for n, t in columns.items())]))


def _cut(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Sorted marks to pieces: number within the block, letters, different turns and the range of turns."""
    for (conv_id, block), marks in groupby(rows, lambda row: row[:2]):
        part, roles, faults, seen = 0, "", "", set()
        last = None
        for _, _, turn, some_roles, some_faults in marks:
            roles, faults = roles + some_roles, faults + some_faults
            if turn is not None and turn != last:
                seen.add(turn)
                last = turn
            while len(roles) > PIECE:
                yield (conv_id, block, part, roles[:PIECE], faults[:PIECE], len(seen), min(seen, default=None),
                       max(seen, default=None))
                part, roles, faults, seen = part + 1, roles[PIECE:], faults[PIECE:], set()
        yield conv_id, block, part, roles, faults, len(seen), min(seen, default=None), max(seen, default=None)


def _counts(pieces: list[tuple], cost: int) -> list[int]:
    """gaps, blank, duplicate, truncated, illegal and cost of a conversation."""
    roles, faults, turns, low, high = zip(*pieces)
    roles, faults = "".join(roles), "".join(faults)
    known = [x for x in low + high if x is not None]
    return [max(known) - min(known) + 1 - sum(turns) if known else 0, *(faults.count(x) for x in "bdt"),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])), cost]


def _search_whole(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, _, _, *piece in rows:
        cost, edits = cheapest_edits(piece[0], piece[1])
        yield conv_id, _counts([piece], cost), edits


def _search_piece(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Adds the cheapest edits from every state to every state, -1 where there are none."""
    for row in rows:
        found = [cheapest_edits(row[3], row[4], a, ((b, 0, ""),)) or (-1, "") for a in STATES for b in STATES]
        yield *row, [cost for cost, _ in found], [edits for _, edits in found]


def _link(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Searched pieces, last one first, to the cheapest way through all of them.

    Edits of one piece from one state never start with those of another end, so comparing them settles ties.
    """
    for conv_id, found in groupby(rows, lambda row: row[0]):
        rest, choices, pieces = {s: cost for s, cost, _ in ENDS}, [], []
        for _, _, _, *piece, costs, edits in found:
            ways = {a: min(((costs[4 * a + b] + rest[b], edits[4 * a + b], b) for b in STATES
                            if costs[4 * a + b] >= 0 and b in rest), default=None) for a in STATES}
            rest = {a: way[0] for a, way in ways.items() if way}
            choices.append(ways)
            pieces.append(piece)
        state, audit = START, []
        for ways in reversed(choices):
            _, edits, state = ways[state]
            audit.append(edits)
        yield conv_id, _counts(pieces[::-1], rest[START]), "".join(audit) + dict((s, e) for s, _, e in ENDS)[state]


def cheapest_audits(turns: DataFrame) -> DataFrame:
    """Per conversation: conv_id, ``counts`` (see ``_counts``) and ``audit``, the initials of its cheapest edits in order."""
    marks = _marks(turns).repartition("conv_id", "block").sortWithinPartitions("conv_id", "block", *_ORDER)
    shape = {"block": "long", "part": "int", "roles": "string", "faults": "string", "turns": "int", "low": "long",
             "high": "long"}
    pieces = cut_lineage(_map(marks.select("conv_id", "block", "turn", "roles", "faults"), _cut, **shape))
    pieces = pieces.withColumn("n", F.count("*").over(W.partitionBy("conv_id")))
    result = {"counts": "array<long>", "audit": "string"}
    whole = _map(pieces.where("n = 1").drop("n"), _search_whole, **result)
    searched = _map(pieces.where("n > 1").drop("n").repartition("conv_id", "block", "part"), _search_piece, **shape,
                    costs="array<long>", edits="array<string>")
    return whole.union(_map(searched.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.desc("block"), F.desc("part")), _link, **result))


def _apply(audit: str, rows: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """Role and text of every turn that the edits leave."""
    state = START
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(rows)
        if edit == "D":
            continue
        if edit in "IR":
            role = "assistant" if _REPLY[state] == ASSISTANT else "user"
        state = _AFTER[state, role[0]]
        yield role, text


def _with_audits(turns: DataFrame) -> DataFrame:
    """All rows in order, each conversation led by its audit in place of a text."""
    rows = _rows(turns).withColumn("counts", F.lit(None).cast("array<long>")).withColumn("is_row", F.lit(True))
    audits = cheapest_audits(turns).withColumnRenamed("audit", "text").withColumn("is_row", F.lit(False))
    rows = rows.unionByName(audits, allowMissingColumns=True)
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "is_row", *_ORDER).select(
        "conv_id", "role", "text", "counts")


def _turns(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, part in groupby(rows, lambda row: row[0]):
        audit = next(part)[2]
        for place, (role, text) in enumerate(_apply(audit, (row[1:3] for row in part))):
            yield conv_id, place, role, text


def _digests(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, part in groupby(rows, lambda row: row[0]):
        _, _, audit, counts = next(part)
        digest = hashlib.sha256()
        for place, (role, text) in enumerate(_apply(audit, (row[1:3] for row in part))):
            digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
        yield conv_id, counts, audit, digest.hexdigest()


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, turn (from 0, without gaps), role and text."""
    return _map(_with_audits(turns), _turns, turn="long", role="string", text="string")


def repair_report(turns: DataFrame) -> DataFrame:
    """Faults and repair of every conversation, one row each.

    ``turns`` has conv_id, turn, role and text.  Returns conv_id, gaps (missing turn numbers), blank, duplicate and
    truncated rows, illegal pairs of neighbouring roles, the cost of the repair, its ``audit`` (initials of keep,
    relabel, delete, insert) and the SHA-256 of the repaired ``role:text`` lines.
    """
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    found = _map(_with_audits(turns), _digests, counts="array<long>", audit="string", repaired_sha256="string")
    return found.select("conv_id", *(F.col("counts")[i].alias(name) for i, name in enumerate(names)), "audit",
                        "repaired_sha256")
