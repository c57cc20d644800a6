import numpy as np
import pytest
from pyspark.sql import functions as F
from estimark.operators.hypothesis import mann_whitney, signed_rank
from estimark.operators.linear import batch_sum
from estimark.operators.scan import value_at_rank
from estimark.plans import program


def test_rank_selects_exactly_as_many_rows(spark):
    rows = spark.range(5003).select((F.pmod(F.xxhash64("id"), F.lit(10 ** 12)) / 1e12).alias("u")).cache()
    for size in (1, 2, 1700, 1701, 3333, 5002, 5003):
        assert rows.where(F.col("u") <= value_at_rank(rows, "u", size - 1)).count() == size


def test_rank_tests_of_three_million_units(spark):
    d = spark.range(3_000_000).select(F.lit(1).alias("g"), (F.col("id") % 2).cast("int").alias("t"),
                                      (F.col("id") % 1000 - 499.5).alias("d"))
    r = signed_rank(d, ["g"], "d").first()
    assert r["n"] == 3_000_000 and r["p_value"] == pytest.approx(1, abs=1e-6)
    assert mann_whitney(d, ["g"], "d").first()["n_variant"] == 1_500_000


def test_batch_sum_adds_many_small_batches(spark):
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        d = spark.range(1000).select(F.col("id").alias("a"), F.when(F.col("id") % 10 == 0, None).otherwise(1.0).alias("b"))
        total = batch_sum(d.repartition(20), ["a", "b"], lambda x: [len(x), *x.sum(axis=0)])
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert total.tolist() == [900, 450_000, 900]
    assert batch_sum(d.limit(0), ["a"], lambda x: [1.0]) is None


def test_balanced_weights_sum_to_the_population(spark, sf01):
    p = program.program_propensity_scores(spark, sf01)
    s = p.agg(F.sum(F.col("treat") - F.col("e")).alias("gap"), F.count("*").alias("n")).first()
    assert abs(s["gap"]) < 1e-6 * s["n"]
