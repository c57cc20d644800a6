import hashlib
import re

import pytest

from corpus import SCHEMA, odd_rows, text
from estimark.llm.components import connected_components
from estimark.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from estimark.llm.near_dedup import drop_near_duplicates, near_duplicates
from estimark.llm.substrings import remove_repeats


def folded(value):
    return re.sub("[A-Z]", lambda m: m[0].lower(), value or "")


@pytest.mark.parametrize("keep,best", [("smallest", min), ("largest", max)])
def test_exact_duplicates_match_grouping_by_text(spark, keep, best):
    rows = odd_rows()
    groups = {}
    for i, t, *_ in rows:
        groups.setdefault(folded(t), []).append(i)
    found = exact_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(5), keep=keep, fan_in=2).collect()
    want = sorted((i, best(ids), len(ids), hashlib.sha256(t.encode()).digest())
                  for t, ids in groups.items() for i in ids)
    assert sorted((r["doc_id"], r["keep_id"], r["group_size"], bytes(r["digest"])) for r in found) == want


def test_exact_duplicates_merge_many_runs(spark):
    docs = spark.range(4000).selectExpr("id as doc_id", "if(id % 3 = 0, 'Hot', concat('t', id % 700)) as text")
    found = {r["doc_id"]: (r["keep_id"], r["group_size"]) for r in exact_duplicates(docs.repartition(40)).collect()}
    assert found[3999] == (0, 1334)
    assert found[701] == (1, sum(i % 700 == 1 and i % 3 != 0 for i in range(4000)))


def brute_components(rows, percent, k=5):
    sets = {}
    for i, t, *_ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", folded(t))
        sets[i] = {tuple(w[j:j + k]) for j in range(max(1, len(w) - k + 1))} if w else set()
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    if label[a] > label[b]:
                        label[a], changed = label[b], True
    return {i: (len(s), label[i]) for i, s in sets.items()}


def near_rows():
    """A family of texts with one to thirty changed words each, beside unrelated ones."""
    base = text(5, 200).split()
    rows = [(100 + i, text(1000 + i, 40)) for i in range(30)]
    for i in range(30):
        own = list(base)
        for j in range(i):
            own[(7 * j + i) % 200] = f"new{i}"
        rows.append((500 - i, " ".join(own)))
    return rows


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicates_match_all_pairs(spark, percent):
    rows = odd_rows() + [(i + 10_000, t, None, None, None) for i, t in near_rows()]
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(4), percent=percent).collect()
    want = brute_components(rows, percent)
    assert len(found) == len(rows)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == want


def test_near_duplicates_in_nodes_too_large_to_compare(spark, monkeypatch):
    from estimark.llm import linking
    monkeypatch.setattr(linking, "NODE_DOCS", 6)
    rows = near_rows()
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), percent=80).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == brute_components(rows, 80)


def test_near_duplicates_of_one_of_many_almost_equal_texts(spark, monkeypatch):
    from estimark.llm import linking
    monkeypatch.setattr(linking, "NODE_DOCS", 6)
    base = text(3, 600).split()
    rows = [(0, " ".join(base))]
    for i in range(1, 13):
        own = list(base)
        own[40 * i] = f"one{i}"
        rows.append((i, " ".join(own)))
        for j in range(9):  # as many changes as leave a link to this text, but to no other
            own[60 * j + 40 * i % 60 + 10] = f"more{i}"
        rows.append((100 + i, " ".join(own)))
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), percent=85).collect()
    want = brute_components(rows, 85)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == want
    assert all(label == 0 for _, label in want.values())


def test_near_duplicates_with_more_runs_than_fit_a_task(spark, monkeypatch):
    from estimark.llm import linking
    monkeypatch.setattr(linking, "NODE_SIZE", 100)
    rows = []
    for i in range(12):
        own = text(300 + i, 200).split()
        rows.append((i, " ".join(own)))
        for j in range(3):
            own[50 * j + 20] = "changed"
        rows.append((100 + i, " ".join(own)))
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), percent=85).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {i: i % 100 for i, _ in rows}


def test_components_of_a_long_chain(spark):
    edges = spark.range(1, 300).selectExpr("id as a", "id - 1 as b").union(spark.createDataFrame([(900, 905)], "a long, b long"))
    found = {r["id"]: r["component"] for r in connected_components(edges).collect()}
    assert found == {**{i: 0 for i in range(300)}, 900: 900, 905: 900}


def brute_remove(rows, length):
    data = [(i, (t or "").encode()) for i, t, *_ in rows]
    times = {}
    for _, b in data:
        for p in range(len(b) - length + 1):
            times[b[p:p + length]] = times.get(b[p:p + length], 0) + 1
    out = []
    for i, b in data:
        gone = bytearray(len(b))
        for p in range(len(b) - length + 1):
            if times[b[p:p + length]] > 1:
                gone[p:p + length] = b"\1" * length
        spans = sum(gone[p] and not (p and gone[p - 1]) for p in range(len(b)))
        out.append((i, len(b), sum(gone), spans, bytes(x for x, g in zip(b, gone) if not g)))
    return sorted(out)


@pytest.mark.parametrize("length", [60, 400])
def test_repeats_are_removed_as_by_comparing_all_strings(spark, length):
    passage = text(77, 110)
    rows = odd_rows() + [(50 + i, f"{text(50 + i, 30 + i)} {passage[i:]}{'ab' * (20 * i)} {text(80 + i, 20)}", None, None, None)
                         for i in range(12)] + [(99, "z" * 3000, None, None, None)]
    found = remove_repeats(spark.createDataFrame(rows, SCHEMA).repartition(6), length=length).collect()
    assert sorted((r["doc_id"], r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in found) == \
        brute_remove(rows, length)


def test_a_very_common_passage_is_dealt_over_many_keys(spark, monkeypatch):
    from estimark.llm import substrings
    monkeypatch.setattr(substrings, "COMMON", 20)
    passage = text(77, 40)
    rows = [(i, f"{text(1000 + i, 20)} {passage} {text(5000 + i, 20)}") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 25)
    try:
        found = remove_repeats(docs, length=60).collect()
        keyed = substrings.open_suffixes(docs, substrings.judged_phrases(docs, 60), 60)
        largest = keyed.groupBy("key").count().agg({"count": "max"}).first()[0]
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted((r["doc_id"], r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in found) == \
        brute_remove(rows, 60)
    assert 1 < largest <= 50


def test_stages_keep_columns_and_empty_tables_stay_empty(spark):
    docs = spark.createDataFrame(odd_rows(), SCHEMA).selectExpr("*", "1 as digest", "2 as component_id", "3 as keep_id")
    for stage in (drop_exact_duplicates, drop_near_duplicates):
        kept = stage(docs)
        assert kept.columns == docs.columns
        ids = {r["doc_id"] for r in kept.collect()}
        assert {1, 9, 10} <= ids and 2 not in ids
        assert stage(docs.limit(0)).count() == 0
    assert remove_repeats(docs.limit(0)).count() == 0
