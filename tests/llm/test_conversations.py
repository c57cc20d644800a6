"""Repair of conversations against a plain version that walks row by row."""

import hashlib
import random

import pytest

from estimark.llm.conversations import cheapest_edits, repair_report, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, audit string"  # the last column is not ours
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}


def plain_edits(roles, faults):
    """Least (cost, edits) by trying every edit of every row for each last role."""
    def insert(best):
        for _ in range(2):
            for last, (cost, edits) in list(best.items()):
                new = "a" if last == "u" else "u"
                best[new] = min(best.get(new, (10 ** 9, "")), (cost + 3, edits + "I"))
        return best
    best = {"": (0, "")}
    for role, fault in zip(roles, faults):
        after = {}
        for last, (cost, edits) in insert(best).items():
            options = [(4, "D", last)]
            if fault in ".t":
                extra = 3 * (fault == "t")
                options.append((3 + extra, "R", "a" if last == "u" else "u"))
                if role in NEXT[last]:
                    options.append((extra, "K", role))
            for more, letter, new in options:
                after[new] = min(after.get(new, (10 ** 9, "")), (cost + more, edits + letter))
        best = after
    best = insert(best)
    return min(best[last] for last in ("", "a") if last in best)


def plain_report(rows):
    """Everything the report says about one conversation; ``rows`` are (turn, role, text)."""
    rows = sorted(((t is not None, t or 0), " " if r is None else r, " " if x is None else x) for t, r, x in rows)
    faults, seen = "", set()
    for _, role, text in rows:
        end = text.rstrip(" \t\n\x0b\f\r")[-1:]
        faults += "b" if not end else "d" if (role, text) in seen else "." if end in ".!?" else "t"
        seen.add((role, text))
    roles = "".join(r[:1] if r[:1] in tuple("sua") else "-" for _, r, _ in rows)
    turns = {t for (known, t), _, _ in rows if known}
    cost, audit = plain_edits(roles, faults)
    left, out = iter(rows), []
    for edit in audit:
        new = "assistant" if out and out[-1][0][0] == "u" else "user"
        if edit == "I":
            out.append((new, ""))
            continue
        _, role, text = next(left)
        if edit != "D":
            out.append((new if edit == "R" else role, text))
    return {"gaps": max(turns) - min(turns) + 1 - len(turns) if turns else 0, "blank": faults.count("b"),
            "duplicate": faults.count("d"), "truncated": faults.count("t"),
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])), "cost": cost,
            "audit": audit,
            "repaired_sha256": hashlib.sha256("\n".join(f"{r}:{x}" for r, x in out).encode()).hexdigest()}


def made_up_chats():
    """Chats with every fault, nulls, tied turns and unknown roles, and one of 2,600 rows; all made up for the test."""
    draw = random.Random(5)
    texts = ["Yes.", "No?", "and then", "", " \t\n", None, "é漢 \U0001f600!", "Yes. \n"]
    rows = []
    for conv in range(60):
        for turn in range(draw.randint(1, 7)):
            for _ in range(draw.choice([0, 1, 1, 1, 1, 2])):
                rows.append((conv, draw.choice([turn, turn, turn, turn + 3, None]),
                             draw.choice(["system", "user", "user", "assistant", "assistant", "tool", None]),
                             draw.choice(texts) if draw.random() < 0.5 else f"said {draw.random()}.", "x"))
    rows += [(10 ** 12, t, draw.choice(["user", "assistant", "tool"]), draw.choice(texts[:3] + [f"{t}."] * 3), "x")
             for t in range(2600)]
    rows += [(-1, 5, "user", "Again.", None)] * 1500  # equal rows
    return rows + [(None, 0, "user", "Who?", None)]


def test_search_finds_the_least_of_the_cheapest_edits():
    draw = random.Random(2)
    for _ in range(3000):
        n = draw.randint(1, 9)
        roles, faults = ("".join(draw.choice(x) for _ in range(n)) for x in ("suuaa-", "...tbd"))
        assert cheapest_edits(roles, faults) == plain_edits(roles, faults), (roles, faults)


@pytest.fixture(scope="module")
def chats(spark):
    return spark.createDataFrame(made_up_chats(), SCHEMA).repartition(5)


def test_report_equals_the_plain_version(chats):
    groups = {}
    for conv, *row, _ in made_up_chats():
        groups.setdefault(conv, []).append(row)
    found = {r["conv_id"]: r.asDict() for r in repair_report(chats).collect()}
    assert set(found) == set(groups)
    for conv, rows in groups.items():
        assert found[conv] == {"conv_id": conv} | plain_report(rows)


def test_repaired_turns_alternate_and_hash_to_the_report(chats):
    turns = {}
    for r in repaired_turns(chats).orderBy("conv_id", "turn").collect():
        turns.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    for r in repair_report(chats).collect():
        own = turns.get(r["conv_id"], [])
        assert hashlib.sha256("\n".join(f"{a}:{b}" for a, b in own).encode()).hexdigest() == r["repaired_sha256"]
        roles = "".join(a[0] for a, _ in own).removeprefix("s")
        assert roles == "ua" * (len(roles) // 2)


def test_no_conversations(spark):
    assert repair_report(spark.createDataFrame([], SCHEMA)).collect() == []
