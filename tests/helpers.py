"""Shared test helpers: comparing a Spark result with a DuckDB reference statement."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TRACE_VIEWS = ["trace_jobs", "trace_tasks", "trace_instances", "trace_sensors", "machine_specs", "trace_archives"]


def data_root(scale: str) -> str:
    """Folder of one scale of the test tables, under ``$TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def odd_root() -> str:
    """The small copy of the tables with nulls, repeated rows and repeated keys."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def duckdb_frame(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TRACE_VIEWS:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def _normal(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.tz_localize("UTC").timestamp() if v.tzinfo is None else v.timestamp()
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(_normal(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_normal(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = [tuple(_normal(v) for v in r) for r in df[columns].itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, repr(round(x, 6)) if isinstance(x, float) else repr(x)) for x in r))


def close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def epoch_timestamps(spark_df):
    """Timestamp columns as epoch seconds, so no session zone enters the comparison."""
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    return spark_df.select(*(
        (F.unix_micros(F.col(f.name)) / 1e6).alias(f.name) if isinstance(f.dataType, T.TimestampType) else F.col(f.name)
        for f in spark_df.schema.fields
    ))


def assert_same_rows(spark_df, expected: pd.DataFrame, rel=1e-9, abs_=1e-9):
    """Same multiset of rows, columns by name; doubles within tolerance."""
    columns = list(spark_df.columns)
    got = epoch_timestamps(spark_df).toPandas()
    assert sorted(got.columns) == sorted(expected.columns), (list(got.columns), list(expected.columns))
    left, right = rows_of(got, columns), rows_of(expected, columns)
    assert len(left) == len(right), f"row counts differ: {len(left)} vs {len(right)}"
    bad = [(x, y) for x, y in zip(left, right) if not all(close(p, q, rel, abs_) for p, q in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
