import math

import numpy as np
from pyspark.sql import functions as F

from estimark.plans import choice as C


def test_validation_laws(spark, sf01, odd):
    for data in (sf01, odd):
        clean = C.clean_choices(spark, data)
        per = clean.groupBy("case_id").agg(F.sum("chosen").alias("c"), F.count(F.lit(1)).alias("n"))
        assert per.where("c != 1 OR n < 2").count() == 0


def test_wide_round_trip(spark, sf01):
    clean = C.clean_choices(spark, sf01)
    back = C.to_long(C.wide_cases(clean))
    assert back.exceptAll(clean.select(*back.columns)).count() == 0
    assert clean.select(*back.columns).exceptAll(back).count() == 0


def test_probabilities_sum_to_one(spark, sf01):
    p = C.mode_choice_probabilities(spark, sf01)
    s = p.groupBy("case_id").agg(F.sum("prob").alias("s")).agg(F.max(F.abs(F.col("s") - 1))).first()[0]
    assert s < 1e-12


def test_conditional_logit_against_numpy(spark, sf001):
    rows = C.clean_choices(spark, sf001).collect()
    cases = {}
    for r in rows:
        cases.setdefault(r.case_id, []).append(r)

    def ll(b):
        tot = 0.0
        for rs in cases.values():
            v = []
            for r in rs:
                asc = {"car": b[0], "bus": 0.0, "rail": b[1], "air": b[2]}[r.alt]
                v.append(asc + b[3] * r.travel_time + b[4] * r.cost)
            v = np.array(v)
            ch = [i for i, r in enumerate(rs) if r.chosen == 1][0]
            tot += v[ch] - (v.max() + math.log(np.exp(v - v.max()).sum()))
        return tot
    got = {r.term: r.estimate for r in C.mode_choice_conditional_logit(spark, sf001).collect()}
    b = np.array([got[t] for t in C.TERMS])
    base = ll(b)
    for i in range(5):
        e = np.zeros(5)
        e[i] = 1e-3 * max(1.0, abs(b[i]))
        assert ll(b + e) <= base + 1e-9 and ll(b - e) <= base + 1e-9


def test_nested_at_scale_one_is_conditional(spark, sf001):
    data = C.case_matrix(C.clean_choices(spark, sf001))
    beta, ll, *_ = C.fit_conditional_logit(data)
    nll = C._nested_scores(data, np.r_[beta, 1.0])[0]
    assert math.isclose(ll, nll, rel_tol=1e-10)
