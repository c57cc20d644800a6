from collections import Counter

from estimark.operators.components import component_labels
from estimark.plans import question_groups as Q
from estimark.sources.tables import read_table


def _roots(links):
    up = {}

    def root(x):
        while up.setdefault(x, x) != x:
            x = up[x]
        return x
    for a, b in links:
        a, b = root(a), root(b)
        up[max(a, b)] = min(a, b)
    return {x: root(x) for x in list(up)}


def test_components_of_chains_rings_and_loops(spark):
    chain = [((i * 37) % 101, ((i + 1) * 37) % 101) for i in range(100)]
    links = chain + [(200, 201), (201, 202), (202, 200), (300, 300), (401, 400), (401, 400)]
    rows = component_labels(spark.createDataFrame(links + [(None, 5)], "x long, y long")).collect()
    assert {r.id: r.label for r in rows} == _roots(links)
    assert component_labels(spark.createDataFrame([], "x long, y long")).count() == 0


def test_question_groups_equal_union_find(spark, sf001, odd, tmp_path):
    for data in (sf001, odd):
        pairs = read_table(spark, data, "question_pairs").collect()
        roots = _roots([(p.qid1, p.qid2) for p in pairs if p.is_duplicate == 1 and None not in (p.qid1, p.qid2)])
        group = {q: roots.get(q, q) for p in pairs for q in (p.qid1, p.qid2) if q is not None}
        size = Counter(group.values())
        against = Counter(group[p.qid1] for p in pairs if p.is_duplicate == 0 and None not in (p.qid1, p.qid2)
                          and group[p.qid1] == group[p.qid2])
        rows = Q.question_duplicate_groups(spark, data).collect()
        assert sorted(map(tuple, rows)) == sorted((q, g, size[g], against[g]) for q, g in group.items())
        assert Q.run_question_contradictions(spark, data, str(tmp_path))["contradictions"] == sum(against.values())
