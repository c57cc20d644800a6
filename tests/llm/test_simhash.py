"""SimHash groups against fingerprints and links computed one by one."""

import random
import re

import numpy as np
import pytest
import xxhash

from estimark.llm import linking
from estimark.llm.simhash import chained, simhash_groups
from corpus import SCHEMA, odd_rows, text, words


def plain_print(value):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), value or ""))
    runs = [" ".join(found[i:i + 3]) for i in range(max(1, len(found) - 2))] if found else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(rows, bits=2):
    prints = {(i, plain_print(t)) for i, t in rows}
    group = {p: i for i, p in sorted(prints, reverse=True)}
    changed = True
    while changed:
        changed = False
        for a in group:
            for b in group:
                if (a ^ b).bit_count() <= bits and group[b] < group[a]:
                    group[a], changed = group[b], True
    return sorted((i, p, group[p]) for i, p in ((i, plain_print(t)) for i, t in rows))


def near_copies():
    """Long texts with one or a few words changed, so that fingerprints differ in few bits."""
    draw, rows = random.Random(4), []
    for group in range(6):
        base = words(100 + group, 400)
        for copy in range(12):
            own = list(base)
            for _ in range(copy // 3):
                own[draw.randrange(400)] = "changed"
            rows.append((1000 * group + draw.randrange(900), " ".join(own)))
    return rows


@pytest.mark.parametrize("node", [2000, 3])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, node):
    monkeypatch.setattr(linking, "NODE_DOCS", node)  # 3: every place counts as crowded
    rows = [r[:2] for r in odd_rows()] + near_copies() + [(-i, text(i, 3)) for i in range(40)]
    docs = spark.createDataFrame([(*r, None, None, None) for r in rows], SCHEMA).repartition(3)
    found = sorted((r[0], r[1] % 2 ** 64, r[2]) for r in simhash_groups(docs).collect())
    assert found == plain_groups(rows)
    assert len({r[2] for r in found}) < len({r[1] for r in found})  # some links aren't between equal fingerprints


def test_chains_keep_every_close_pair():
    draw = np.random.default_rng(3)
    for bits in (1, 2, 3, 5):
        close = np.array([sum(1 << int(b) for b in draw.choice(64, bits, replace=False)) for _ in range(3000)], np.uint64)
        assert chained(close, bits).all()
        assert chained(draw.integers(0, 2 ** 63, 3000, dtype=np.uint64), bits).mean() < 0.01


def test_no_documents(spark):
    assert simhash_groups(spark.createDataFrame([], SCHEMA)).collect() == []
