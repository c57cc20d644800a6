import math

import numpy as np
from estimark.plans import program as G
from tests.helpers import assert_same, duck


def test_propensity_laws(spark, sf01):
    p = G.propensity_frame(spark, sf01)
    from pyspark.sql import functions as F
    r = p.agg(F.avg("e").alias("me"), F.avg("treat").alias("mt"),
              *[F.sum((F.col("treat") - F.col("e")) * F.col(c)).alias(c) for c in G.COVARIATES]).first()
    assert math.isclose(r.me, r.mt, abs_tol=1e-8)
    for c in G.COVARIATES:
        assert abs(r[c]) < 1e-4 * (1 + abs(p.agg(F.sum(F.abs(F.col(c)))).first()[0]))


def brute_force_match(rows, caliper):
    controls = [(r.logit_e, r.person_id, r.re78) for r in rows if r.treat == 0]
    out = []
    for r in rows:
        if r.treat != 1:
            continue
        best = min(controls, key=lambda c: (abs(c[0] - r.logit_e), c[1]))
        if abs(best[0] - r.logit_e) <= caliper:
            out.append((r.person_id, best[1], r.re78 - best[2]))
    return out


def test_matching_against_brute_force(spark, sf001):
    from estimark.operators.matching import nearest_match
    p = G.propensity_frame(spark, sf001)
    rows = p.select("person_id", "treat", "logit_e", "re78").collect()
    sd = float(np.std([r.logit_e for r in rows], ddof=1))
    expect = sorted((a, b) for a, b, _ in brute_force_match(rows, 0.2 * sd))
    got = sorted((r.person_id, r.match_id) for r in
                 nearest_match(p, "person_id", "treat", "logit_e", 0.2 * sd, rows_per_bucket=40).collect())
    assert got == expect
    res = G.program_matching_att(spark, sf001).first()
    diffs = [d for _, _, d in brute_force_match(rows, 0.2 * sd)]
    assert res.n_pairs == len(diffs)
    assert math.isclose(res.att, float(np.mean(diffs)), rel_tol=1e-9)


def test_matching_ties_go_to_lower_id(spark):
    from estimark.operators.matching import nearest_match
    # made-up scores: two controls equally far from the treated row, and a duplicate score
    rows = [(1, 1, 0.5), (10, 0, 0.4), (9, 0, 0.6), (7, 0, 0.4), (2, 1, 2.0)]
    df = spark.createDataFrame(rows, "id long, t int, s double")
    got = {r.id: r.match_id for r in nearest_match(df, "id", "t", "s", None).collect()}
    assert got == {1: 7, 2: 9}


def test_weighting_with_constant_score_is_difference_in_means(spark):
    from pyspark.sql import functions as F
    # made-up persons with a constant score
    rows = [(i, i % 2, 100.0 * (i % 7) + 5 * (i % 2)) for i in range(40)]
    df = spark.createDataFrame(rows, "person_id long, treat int, re78 double").withColumn("e", F.lit(0.3))
    t, y, e = F.col("treat") == 1, F.col("re78"), F.col("e")
    for wt, wc in G.WEIGHT_SCHEMES.values():
        r = df.agg((F.sum(F.when(t, wt(e) * y)) / F.sum(F.when(t, wt(e)))
                    - F.sum(F.when(~t, wc(e) * y)) / F.sum(F.when(~t, wc(e)))).alias("est"),
                   (F.avg(F.when(t, y)) - F.avg(F.when(~t, y))).alias("dm")).first()
        assert math.isclose(r.est, r.dm, rel_tol=1e-12)


def test_clean_persons_sql(spark, sf01, odd):
    for data in (sf01, odd):
        assert_same(G.program_units_ingest(spark, data).collect(), duck(G.CLEAN_PERSONS_SQL, data), ["person_id"])
