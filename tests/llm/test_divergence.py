"""Differences between sources against plain counting with whole numbers."""

import re
from collections import Counter, defaultdict

import numpy as np

from corpus import odd_rows, text
from estimark.llm.divergence import _shares, source_divergence

SCHEMA = "doc_id long, text string, source string, lang string, value long, word string"  # the last two aren't ours


def plain(rows, top=200, min_docs=3):
    groups, docs = defaultdict(Counter), defaultdict(Counter)
    for _, t, source, lang, *_ in rows:
        lang, source = lang or "", source or ""
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        groups[lang, source].update(found)
        docs[lang].update(set(found))
    out = set()
    for lang in docs:
        vocabulary = [w for w, n in docs[lang].items() if n >= min_docs]
        share = lambda counts: {w: 1 + 10 ** 9 * (counts[w] + 1) // (sum(counts[v] for v in vocabulary) + len(vocabulary))
                                for w in vocabulary}
        own = {s: share(c) for (l, s), c in groups.items() if l == lang}
        whole = share(sum((c for (l, _), c in groups.items() if l == lang), Counter()))
        differ = lambda p, q: (p - q) ** 2 // q
        for s, p in own.items():
            pairs = [(-sum(differ(p[w], q[w]) for w in vocabulary), o.encode()) for o, q in own.items() if o != s]
            terms = [(-differ(p[w], whole[w]), w.encode()) for w in vocabulary if groups[lang, s][w] and p[w] > whole[w]]
            for part, found in (("pair", pairs), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item.decode(), -v, i + 1) for i, (v, item) in enumerate(sorted(found))}
    return out


def test_divergence_equals_plain_counting(spark):
    rows = [(*r[:4], 1, "x") for r in odd_rows()]
    rows += [(100 + i, text(i % 40, 30 + i), "abcdé"[i * i % 5], ["en", "de"][i % 2], 1, "x") for i in range(120)]
    rows += [(900, "only one", "a", "fr", 1, None), (901, None, "b", "fr", 1, None), (902, "x", "z", "it", 1, None)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(7)
    for top in (200, 3):
        found = source_divergence(docs, top=top).collect()
        assert len(found) == len(set(found))
        assert {tuple(r) for r in found} == plain(rows, top)


def test_shares_of_huge_counts_are_exact():
    counts, total = [0, 7, 10 ** 13, 8 * 10 ** 15 - 1], 8 * 10 ** 15
    assert _shares(np.array(counts), total).tolist() == [1 + 10 ** 9 * (c + 1) // total for c in counts]


def test_no_documents(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []
