"""Comparison helpers: run reference SQL in DuckDB and compare with a Spark result."""

import glob
import math
import os

import duckdb


def duck(sql: str, data_dir: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = rel.columns
    return [dict(zip(cols, r)) for r in rel.fetchall()]


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def close(a, b, rel=1e-6, abs_=1e-9):
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same(spark_rows, sql_rows, key, rel=1e-6, abs_=1e-9):
    """Same keys, and every column of the Spark result equal within tolerance."""
    s = {tuple(r[k] for k in key): r for r in (x.asDict() for x in spark_rows)}
    d = {tuple(r[k] for k in key): r for r in sql_rows}
    assert set(s) == set(d), (sorted(set(s) ^ set(d), key=str)[:5])
    for k, row in s.items():
        for c, v in row.items():
            assert close(v, d[k][c], rel, abs_), (k, c, v, d[k][c])
