"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estimark.session import checkpoint_dir


def component_labels(links: DataFrame) -> DataFrame:
    """(id, label) for every id in the two columns of ``links``, label being the smallest id that links lead to.

    Each round, ids and their labels take the smallest label next to them, then the label of their label, so that long
    chains shorten by about half.  Rounds go on until no label moves.
    """
    checkpoint_dir(links.sparkSession)
    a, b = (F.col(c).alias(n) for c, n in zip(links.columns, "ab"))
    pairs = links.select(a, b).where("a is not null and b is not null")
    pairs = pairs.union(pairs.select("b", "a")).distinct().checkpoint()
    labels, before = pairs.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("id"), F.least("a", "m").alias("label")), None
    while True:
        labels = labels.checkpoint()
        now = labels.agg(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0]
        if now == before:
            return labels
        before = now
        near = pairs.join(labels.toDF("b", "other"), "b").groupBy("a").agg(F.min("other").alias("m"))
        hooks = labels.join(near.withColumnRenamed("a", "id"), "id").select(
            F.explode(F.array("id", "label")).alias("id"), F.col("m").alias("label"))
        lower = labels.union(hooks).groupBy("id").agg(F.min("label").alias("label"))
        labels = lower.join(lower.toDF("label", "next"), "label").select("id", F.col("next").alias("label"))
