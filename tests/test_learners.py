import math

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F
from estimark.plans import choice, learners, text


def persons(spark, n=6000, effect=500.0):
    """Persons with a known programme effect that doubles for married ones; made up for the test."""
    rows = spark.range(n).select(
        F.col("id").alias("person_id"), F.col("id").cast("double").alias("k"),
        (F.pmod(F.xxhash64("id", F.lit(1)), F.lit(1000)) / 1000.0).alias("u"),
        (F.pmod(F.xxhash64("id", F.lit(2)), F.lit(1000)) / 1000.0).alias("age"),
        F.pmod(F.xxhash64("id", F.lit(3)), F.lit(2)).cast("double").alias("married"))
    rows = rows.withColumn("treat", (F.col("u") < 0.3 + 0.4 * F.col("age")).cast("double"))
    noise = F.pmod(F.xxhash64("person_id", F.lit(4)), F.lit(200)) - 99.5
    rows = rows.withColumn("re78", 3000 * F.col("age") + effect * F.col("treat") * (1 + F.col("married")) + noise)
    rows = rows.withColumn("t0", F.lit(0.0)).withColumn("t1", F.lit(1.0)).withColumn("fold", F.col("person_id") % 3)
    for name, first in (("x", []), ("x_own", ["treat"]), ("x_0", ["t0"]), ("x_1", ["t1"])):
        rows = VectorAssembler(inputCols=[*first, "age", "married"], outputCol=name).transform(rows)
    return rows.select("person_id", "married", "treat", "re78", "fold", "x", "x_own", "x_0", "x_1").cache()


def test_every_learner_recovers_a_known_effect(spark, monkeypatch):
    rows = persons(spark)
    monkeypatch.setattr(learners, "persons_with_vectors", lambda *_: rows)
    found = learners.program_person_effects(spark, "", 3).join(rows.select("person_id", "married"), "person_id")
    means = {r["married"]: r for r in found.groupBy("married").agg(
        *[F.avg(c).alias(c) for c in ("effect_t", "effect_s", "effect_x")]).collect()}
    for learner in ("effect_t", "effect_x", "effect_s"):
        assert abs(means[0.0][learner] - 500) < 150 and abs(means[1.0][learner] - 1000) < 200
    both = learners.program_double_ml_effect(spark, "", 3).first()
    assert abs(both["estimate"] - 750) < 60 and 0 < both["std_error"] < 20 and both["r2_outcome"] > 0.8


def test_usual_values_leave_out_the_fold(spark):
    rows = spark.createDataFrame([("e", f"d{i % 60}", i % 3, float(i % 60 + i % 7)) for i in range(600)],
                                 "e string, d string, fold int, v double")
    found = {r["d"]: r for r in learners.usual_values(rows, ["e"], "d", "v", 3).collect()}
    assert len(found) == 60
    data = [(r["d"], r["fold"], r["v"]) for r in rows.collect()]
    for f in range(3):
        kept = [(d, v) for d, fold, v in data if fold != f]
        own = [v for d, v in kept if d == "d41"]
        mean = sum(v for _, v in kept) / len(kept)
        assert math.isclose(found["d41"][f"usual{f}"], (sum(own) + learners.FEW * mean) / (len(own) + learners.FEW))


def test_ml_adjustment_keeps_the_effect_and_does_not_widen_it(spark, sf001):
    for r in learners.experiment_ml_adjusted_effect(spark, sf001).collect():
        assert abs(r["estimate"] - r["unadjusted_diff"]) < 5 * r["unadjusted_error"]


def test_cheaper_rail_takes_trips_from_every_other_mode(spark, sf01):
    rows = {r["alt"]: r for r in choice.trip_fare_scenario(spark, sf01).collect()}
    cases = sum(r["observed"] for r in rows.values())
    for r in rows.values():
        assert math.isclose(r["trips_now"], r["observed"], rel_tol=1e-6)
        assert (r["change"] > 0) == (r["alt"] == "rail")
    assert math.isclose(sum(r["trips_then"] for r in rows.values()), cases, rel_tol=1e-9)


def test_lemmas_of_messages(spark, monkeypatch):
    rows = spark.createDataFrame([(1, "Who WON?  You are the winner!\tCLAIM now"), (2, None), (3, " ")],
                                 "msg_id long, text string")
    monkeypatch.setattr(text, "messages", lambda *_: rows)
    found = {r["msg_id"]: r.asDict() for r in text.message_lemma_features(spark, "").collect()}
    assert found[1] == {"msg_id": 1, "lemmas": ["who", "win", "you", "be", "the", "win", "claim", "now"], "n_noun": 0,
                        "n_pronoun": 2, "n_verb": 4, "n_adjective": 0, "n_adverb": 1}
    assert set(found) == {1, 3} and found[3]["lemmas"] == []
