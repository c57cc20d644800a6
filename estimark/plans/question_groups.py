"""Groups of questions that one answer can serve."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estimark.operators.components import component_labels
from estimark.sources.tables import read_table


def grouped_questions(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(questions with their group, contradicting pairs with theirs) of labelled pairs of question ids.

    Pairs without a label tell nothing, but their questions count; an id that is null is no question.
    """
    asked = pairs.select(F.explode(F.array("qid1", "qid2")).alias("qid")).where("qid is not null").distinct()
    labels = component_labels(pairs.where("is_duplicate = 1").select("qid1", "qid2"))
    groups = asked.join(labels.withColumnRenamed("id", "qid"), "qid", "left").select(
        "qid", F.coalesce("label", "qid").alias("group_id")).cache()
    against = pairs.where("is_duplicate = 0").join(groups.toDF("qid1", "group_id"), "qid1").join(
        groups.toDF("qid2", "other"), "qid2").where("group_id = other").select("pair_id", "qid1", "qid2", "group_id")
    return groups, against


def question_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per question: the lowest id of its group, the group's size, and how many pairs labels set against it.

    Questions belong together when a chain of pairs labelled as duplicates links them.  Pairs within a group that are
    labelled as different contradict that chain.
    """
    groups, against = grouped_questions(read_table(spark, data_dir, "question_pairs"))
    sizes = groups.groupBy("group_id").agg(F.count("*").alias("group_size")).join(
        against.groupBy("group_id").agg(F.count("*").alias("n_contradictions")), "group_id", "left")
    return groups.join(sizes, "group_id").select("qid", "group_id", "group_size",
                                                 F.coalesce("n_contradictions", F.lit(0)).alias("n_contradictions"))


def run_question_contradictions(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Write the pairs labelled as different although their group says otherwise, for a second look."""
    _, against = grouped_questions(read_table(spark, data_dir, "question_pairs"))
    against.write.mode("overwrite").parquet(os.path.join(out_dir, "contradictions"))
    return {"contradictions": spark.read.parquet(os.path.join(out_dir, "contradictions")).count()}
