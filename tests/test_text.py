import collections
import math

import regex

from estimark.plans import text as T
from estimark.sources.tables import read_table


def py_clean(s):
    s = s.lower()
    s = regex.sub(r"[^\p{L}\p{Nd}\s]", " ", s)
    return [t for t in s.split() if t not in T.STOP_WORDS]


def test_clean_text_matches_python(spark, sf01, odd):
    for data in (sf01, odd):
        raw = {r.msg_id: r.text for r in read_table(spark, data, "messages").collect() if r.text is not None}
        got = {r.msg_id: list(r.tokens) for r in T.clean_message_text(spark, data).collect()}
        assert set(got) == set(raw)
        bad = [k for k in raw if got[k] != py_clean(raw[k])]
        assert not bad, bad[:3]


def test_term_frequencies_brute_force(spark, sf01):
    raw = read_table(spark, sf01, "messages").collect()
    counts = collections.Counter()
    for r in raw:
        if r.text is not None:
            counts.update(py_clean(r.text))
    kept = sorted(((c, t) for t, c in counts.items() if c >= 2), key=lambda x: (-x[0], x[1]))
    expect = {t: (c, i + 1) for i, (c, t) in enumerate(kept)}
    got = {r.term: (r["count"], r.vocab_id) for r in T.message_term_frequencies(spark, sf01).collect()
           if r.label_group == "all"}
    assert got == expect


def test_ngram_counts_sum_to_corpus(spark, sf01):
    raw = [r.text for r in read_table(spark, sf01, "messages").collect() if r.text is not None]
    corpus = collections.Counter()
    for s in raw:
        tk = regex.findall(r"\w{2,}", s.lower())
        corpus.update(tk)
        corpus.update(a + " " + b for a, b in zip(tk, tk[1:]))
    top = sorted(corpus.items(), key=lambda x: (-x[1], x[0]))[:1000]
    got = collections.Counter()
    for r in T.message_ngram_counts(spark, sf01).collect():
        got[r.term] += r["count"]
    assert dict(got) == dict(top)


def test_tfidf_unit_norm(spark, sf01):
    from pyspark.sql import functions as F
    norms = T.message_tfidf(spark, sf01).groupBy("msg_id").agg(F.sum(F.col("weight") ** 2).alias("s")).collect()
    assert all(math.isclose(r.s, 1.0, rel_tol=1e-9) for r in norms)


def test_chronological_split(spark, sf01):
    rows = T.message_chronological_split(spark, sf01).collect()
    raw = {r.msg_id: r.sent_at for r in read_table(spark, sf01, "messages").collect() if r.label is not None}
    order = sorted(raw, key=lambda k: (raw[k], k))
    n = len(order)
    got = {r.msg_id: (r.split, r.fold) for r in rows}
    for i, k in enumerate(order, start=1):
        assert got[k] == ("train" if i <= int(0.8 * n) else "test", (5 * (i - 1)) // n)


def test_chronological_split_sql(spark, sf01, odd):
    from tests.helpers import assert_same, duck
    for data in (sf01, odd):
        assert_same(T.message_chronological_split(spark, data).collect(),
                    duck(T.CHRONOLOGICAL_SPLIT_SQL, data), ["msg_id"])
