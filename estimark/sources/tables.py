"""Declared schemas of the analysis tables and a reader that enforces them.

Reading with a declared schema (never inferring) means a column that changes
type upstream fails loudly instead of silently changing results, and lets the
Parquet scan prune to the requested columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _I, _D, _S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()
_TS, _DT, _B = T.TimestampType(), T.DateType(), T.BooleanType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "movie_ratings": _schema(("user_id", _L), ("movie_id", _L), ("rating", _D),
                             ("rated_at", _TS), ("ingested_at", _TS)),
    "movies": _schema(("movie_id", _L), ("title", _S), ("genres", _S), ("release_year", _I)),
    "trial_units": _schema(("person_id", _L), ("treat", _I), ("age", _I), ("educ", _I),
                           ("black", _I), ("hispan", _I), ("married", _I), ("nodegree", _I),
                           ("re74", _D), ("re75", _D), ("re78", _D), ("site", _S)),
    "county_panel": _schema(("county_id", _L), ("state", _S), ("year", _I), ("adopted_year", _I),
                            ("uninsured", _D), ("median_income", _D), ("unemployment", _D),
                            ("population", _L)),
    "ab_exposures": _schema(("user_id", _L), ("experiment", _S), ("variant", _S), ("segment", _S),
                            ("page_layout", _S), ("price_display", _S), ("engaged", _I),
                            ("pre_value", _D), ("value", _D), ("converted", _I),
                            ("assigned_at", _TS), ("logged_at", _TS)),
    "trip_choices": _schema(("case_id", _L), ("alt", _S), ("chosen", _I), ("available", _I),
                            ("travel_time", _D), ("cost", _D), ("income", _D), ("party_size", _I)),
    "churn_accounts": _schema(("account_id", _L), ("plan", _S), ("arm", _I), ("signup_date", _DT),
                              ("tenure_days", _D), ("churned", _B), ("age", _I), ("score", _D)),
    "messages": _schema(("msg_id", _L), ("sent_at", _TS), ("channel", _S), ("text", _S), ("label", _S)),
    "question_pairs": _schema(("pair_id", _L), ("qid1", _L), ("qid2", _L), ("question1", _S),
                              ("question2", _S), ("is_duplicate", _I)),
    "store_demand": _schema(("sale_date", _DT), ("store_id", _I), ("item_id", _L), ("units", _I)),
    "episode_steps": _schema(("episode_id", _L), ("user_id", _L), ("cohort", _S), ("step", _I),
                             ("state", _S), ("action", _S), ("reward", _D), ("logged_at", _TS)),
    "races": _schema(("race_id", _L), ("state", _S), ("year", _I), ("seat_class", _I), ("margin", _D),
                     ("vote_next", _D), ("terms_house", _I), ("terms_senate", _I), ("population", _L)),
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))
