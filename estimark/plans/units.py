"""Shared preparation of the experiment exposure log.

Every experiment analysis works on *user-level units*: one row per
(experiment, user) after exact repeated log rows are removed and users who
were put into two variants of the same experiment are excluded from it.
Both steps are grouped aggregations, so a hot experiment or a heavy user is
combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estimark.sources.tables import read_table

UNIT_KEY = ["experiment", "user_id"]


def normalise_segment(c="segment"):
    return F.lower(F.trim(F.col(c)))


def clean_exposures(raw: DataFrame) -> DataFrame:
    """Exposure rows with exact repeats removed (segment text left as logged)."""
    return raw.dropDuplicates()


def _unit_aggregate(exposures: DataFrame) -> DataFrame:
    value = F.col("value")
    return exposures.groupBy(*UNIT_KEY).agg(
        F.count_distinct("variant").alias("n_variants"),
        F.min("variant").alias("variant"),
        F.sum(value).alias("value"),
        F.max("converted").alias("converted"),
        F.max("engaged").alias("engaged"),
        F.max("pre_value").alias("pre_value"),
        F.min(normalise_segment()).alias("segment"),
    )


def exposure_units(exposures_raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(units, excluded counts per experiment) from the raw exposure log.

    ``value`` of a unit is the sum of its non-null values (null when all are
    null); ``converted``, ``engaged`` and ``pre_value`` are maxima.
    """
    agg = _unit_aggregate(clean_exposures(exposures_raw))
    units = agg.where(F.col("n_variants") == 1).drop("n_variants")
    excluded = agg.groupBy("experiment").agg(
        F.count(F.when(F.col("n_variants") > 1, 1)).alias("n_excluded"))
    return units, excluded


def load_units(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return exposure_units(read_table(spark, data_dir, "ab_exposures"))


def units_only(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_units(spark, data_dir)[0]


# Reference SQL (DuckDB dialect) for the user-level units, used by the SQL
# statements that check the experiment jobs.
UNITS_SQL = """
WITH ex AS (SELECT DISTINCT * FROM ab_exposures),
agg AS (
  SELECT experiment, user_id, count(DISTINCT variant) AS nv, min(variant) AS variant,
         sum(value) AS value, max(converted) AS converted, max(engaged) AS engaged,
         max(pre_value) AS pre_value, min(lower(trim(segment))) AS segment
  FROM ex GROUP BY experiment, user_id),
units AS (SELECT * FROM agg WHERE nv = 1)
"""
