"""Declared schemas of the five raw trace tables and their readers.

Column names and order are those of the headerless CSV files the trace is
delivered in. Every column is nullable; times are epoch seconds.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetcast.functions.columns import nan_to_null

# Columns of each raw table, in file order, with their declared types.
TABLE_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "job_table": [
        ("job_name", "string"), ("inst_id", "string"), ("user", "string"), ("status", "string"),
        ("start_time", "double"), ("end_time", "double"),
    ],
    "task_table": [
        ("job_name", "string"), ("task_name", "string"), ("inst_num", "double"), ("status", "string"),
        ("start_time", "double"), ("end_time", "double"), ("plan_cpu", "double"), ("plan_mem", "double"),
        ("plan_gpu", "double"), ("gpu_type", "string"),
    ],
    "instance_table": [
        ("job_name", "string"), ("task_name", "string"), ("inst_name", "string"), ("worker_name", "string"),
        ("inst_id", "string"), ("status", "string"), ("start_time", "double"), ("end_time", "double"),
        ("machine", "string"),
    ],
    "sensor_table": [
        ("job_name", "string"), ("task_name", "string"), ("worker_name", "string"), ("inst_id", "string"),
        ("machine", "string"), ("gpu_name", "string"), ("cpu_usage", "double"), ("gpu_wrk_util", "double"),
        ("avg_mem", "double"), ("max_mem", "double"), ("avg_gpu_wrk_mem", "double"),
        ("max_gpu_wrk_mem", "double"), ("read", "double"), ("write", "double"), ("read_count", "double"),
        ("write_count", "double"),
    ],
    "machine_spec": [
        ("machine", "string"), ("gpu_type", "string"), ("cap_cpu", "double"), ("cap_mem", "double"),
        ("cap_gpu", "double"),
    ],
}

# Names of the typed tables each raw table lands as.
LANDED_NAMES = {
    "job_table": "trace_jobs",
    "task_table": "trace_tasks",
    "instance_table": "trace_instances",
    "sensor_table": "trace_sensors",
    "machine_spec": "machine_specs",
}


_TYPES = {"string": T.StringType(), "double": T.DoubleType()}


def schema_of(table: str) -> T.StructType:
    """The declared Spark schema of a raw table."""
    return T.StructType([T.StructField(name, _TYPES[kind], True) for name, kind in TABLE_COLUMNS[table]])


def clean(df: DataFrame, table: str) -> DataFrame:
    """Apply the declared schema: cast every column and turn NaN into NULL."""
    cols = []
    for name, kind in TABLE_COLUMNS[table]:
        c = F.col(name).cast(kind)
        cols.append((nan_to_null(c) if kind == "double" else c).alias(name))
    return df.select(*cols)


class TraceTables(NamedTuple):
    """The five raw tables of one trace, typed, NaN read as NULL."""

    jobs: DataFrame
    tasks: DataFrame
    instances: DataFrame
    sensors: DataFrame
    machines: DataFrame


def read_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one landed Parquet table with its declared schema (NaN as NULL)."""
    return clean(spark.read.schema(schema_of(table)).parquet(path), table)


# Raw tables in the order of the fields above.
TRACE_ORDER = ["job_table", "task_table", "instance_table", "sensor_table", "machine_spec"]


def read_trace(spark: SparkSession, root: str) -> TraceTables:
    """Read the five landed Parquet tables ``<root>/<name>.parquet``."""
    return TraceTables(
        *(read_table(spark, f"{root}/{LANDED_NAMES[t]}.parquet", t)
          for t in TRACE_ORDER)
    )
