"""Data-quality reports over the raw trace tables.

These profile what the joins downstream silently do with dirty input:
repeated rows multiply, orphans are dropped or nulled, open and reversed
intervals distort the levels. Each report is a handful of aggregations;
wherever a join is needed, the child side is first aggregated to one row
per key, so a key holding a large share of all rows costs no more than
any other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcast.functions.columns import nan_to_null
from fleetcast.sources.trace_tables import TABLE_COLUMNS

# Grain keys of each table, as the report names it.
GRAIN_KEYS = {
    "trace_jobs": ("job_table", ["job_name"]),
    "trace_tasks": ("task_table", ["job_name", "task_name"]),
    "trace_instances": ("instance_table", ["worker_name"]),
    "trace_sensors": ("sensor_table", ["worker_name"]),
    "machine_specs": ("machine_spec", ["machine"]),
}


def table_integrity(raw: DataFrame, table_name: str, table: str, keys: list[str]) -> DataFrame:
    """One report row for a raw table, read as delivered (NaN kept, not nulled).

    repeated_rows = rows beyond the first of each distinct row (NaN equals
    NaN); conflicting_keys = non-null keys found in two or more distinct
    rows; null_keys = rows with a NULL key column; nan_values = NaN cells.
    """
    columns = [name for name, _ in TABLE_COLUMNS[table]]
    doubles = [name for name, kind in TABLE_COLUMNS[table] if kind == "double"]
    distinct = raw.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))
    n = F.col("n")
    any_null_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    nan_cells = reduce(lambda a, b: a + b, [F.when(F.isnan(c), 1).otherwise(0) for c in doubles], F.lit(0))
    totals = distinct.agg(
        F.sum(n).alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.coalesce(F.sum(F.when(any_null_key, n)), F.lit(0)).alias("null_keys"),
        F.coalesce(F.sum(n * nan_cells), F.lit(0)).alias("nan_values"),
    )
    conflicts = (
        distinct.where(~any_null_key)
        .groupBy(*keys).count()
        .where(F.col("count") >= 2)
        .agg(F.count(F.lit(1)).alias("conflicting_keys"))
    )
    return totals.select(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        (F.coalesce(F.col("rows"), F.lit(0)) - F.col("distinct_rows")).cast("bigint").alias("repeated_rows"),
        conflicts.select("conflicting_keys").scalar().cast("bigint").alias("conflicting_keys"),
        F.col("null_keys").cast("bigint").alias("null_keys"),
        F.col("nan_values").cast("bigint").alias("nan_values"),
    )


def trace_integrity_report(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """Integrity rows for every raw table given, keyed by the table's name."""
    parts = [
        table_integrity(df, name, GRAIN_KEYS[name][0], GRAIN_KEYS[name][1])
        for name, df in raw_tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def unmatched_count(relation: str, child: DataFrame, parent: DataFrame, child_keys: list[str],
                    parent_keys: list[str] | None = None) -> DataFrame:
    """child_rows and the rows whose key finds no equal key in the parent.

    Children are counted per key before the anti join, so the join sees
    one row per distinct key; a NULL key never matches.
    """
    parent_keys = parent_keys or child_keys
    per_key = child.groupBy(*child_keys).agg(F.count(F.lit(1)).alias("n"))
    parents = parent.select(*[F.col(p).alias(c) for p, c in zip(parent_keys, child_keys)]).distinct()
    unmatched = per_key.join(parents, child_keys, "left_anti").agg(F.sum("n").alias("u"))
    return per_key.agg(F.sum("n").alias("child_rows")).select(
        F.lit(relation).alias("relation"),
        F.coalesce(F.col("child_rows"), F.lit(0)).cast("bigint").alias("child_rows"),
        F.coalesce(unmatched.select("u").scalar(), F.lit(0)).cast("bigint").alias("unmatched_rows"),
    )


def orphan_references(jobs: DataFrame, tasks: DataFrame, instances: DataFrame, sensors: DataFrame,
                      machines: DataFrame) -> DataFrame:
    """Rows per relation whose reference into the parent table finds nothing."""
    parts = [
        unmatched_count("task_job", tasks, jobs, ["job_name"]),
        unmatched_count("instance_task", instances, tasks, ["job_name", "task_name"]),
        unmatched_count("sensor_instance", sensors, instances, ["worker_name"]),
        unmatched_count("instance_sensor", instances, sensors, ["worker_name"]),
        unmatched_count("instance_machine", instances, machines, ["machine"]),
    ]
    return reduce(DataFrame.unionByName, parts)


def _count_row(check: str, table_name: str, df: DataFrame, condition) -> DataFrame:
    return df.agg(F.count(F.when(condition, 1)).alias("rows")).select(
        F.lit(check).alias("check"), F.lit(table_name).alias("table_name"), F.col("rows").cast("bigint")
    )


def interval_anomalies(jobs: DataFrame, tasks: DataFrame, instances: DataFrame) -> DataFrame:
    """Counts of open, reversed and out-of-order intervals (NaN read as NULL)."""
    i_start, i_end = nan_to_null("start_time"), nan_to_null("end_time")
    inst = instances.select(i_start.alias("s"), i_end.alias("e"))
    task = tasks.select("job_name", nan_to_null("start_time").alias("s"), nan_to_null("end_time").alias("e"))
    job = jobs.select("job_name", nan_to_null("start_time").alias("submit"))
    s, e = F.col("s"), F.col("e")
    # Jobs counted per (job_name, submit) so the pair count below joins
    # distinct values with multiplicities instead of raw repeated rows.
    submits = job.where(F.col("submit").isNotNull()).groupBy("job_name", "submit").agg(F.count(F.lit(1)).alias("m"))
    before = (
        task.where(s.isNotNull()).join(submits, "job_name")
        .agg(F.coalesce(F.sum(F.when(s < F.col("submit"), F.col("m"))), F.lit(0)).alias("rows"))
        .select(F.lit("task_before_submit").alias("check"), F.lit("trace_tasks").alias("table_name"),
                F.col("rows").cast("bigint"))
    )
    parts = [
        _count_row("instance_open", "trace_instances", inst, s.isNotNull() & e.isNull()),
        _count_row("instance_no_start", "trace_instances", inst, s.isNull()),
        _count_row("instance_reversed", "trace_instances", inst, e < s),
        _count_row("task_never_started", "trace_tasks", task, s.isNull()),
        _count_row("task_reversed", "trace_tasks", task, e < s),
        before,
        _count_row("job_no_submit", "trace_jobs", job, F.col("submit").isNull()),
    ]
    return reduce(DataFrame.unionByName, parts)


# Reference statements (DuckDB dialect).

def _integrity_sql(table_name: str) -> str:
    table, keys = GRAIN_KEYS[table_name]
    columns = ", ".join(f'"{name}"' for name, _ in TABLE_COLUMNS[table])
    doubles = [name for name, kind in TABLE_COLUMNS[table] if kind == "double"]
    any_null = " OR ".join(f'"{k}" IS NULL' for k in keys)
    nan_cells = " + ".join(f'(CASE WHEN isnan("{c}") THEN 1 ELSE 0 END)' for c in doubles) or "0"
    key_list = ", ".join(f'"{k}"' for k in keys)
    return f"""
SELECT '{table_name}' AS table_name, CAST(sum(n) AS BIGINT) AS rows,
       CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM (
          SELECT {key_list} FROM (SELECT DISTINCT {columns} FROM {table_name}) d
          WHERE NOT ({any_null}) GROUP BY {key_list} HAVING count(*) >= 2) c) AS conflicting_keys,
       CAST(coalesce(sum(CASE WHEN {any_null} THEN n END), 0) AS BIGINT) AS null_keys,
       CAST(coalesce(sum(n * ({nan_cells})), 0) AS BIGINT) AS nan_values
FROM (SELECT {columns}, count(*) AS n FROM {table_name} GROUP BY ALL) g
"""


TRACE_INTEGRITY_REPORT_SQL = "\nUNION ALL\n".join(_integrity_sql(t) for t in GRAIN_KEYS)

ORPHAN_REFERENCES_SQL = """
SELECT 'task_job' AS relation, CAST(count(*) AS BIGINT) AS child_rows,
       CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM trace_jobs j WHERE j.job_name = c.job_name)) AS BIGINT)
         AS unmatched_rows
FROM trace_tasks c
UNION ALL
SELECT 'instance_task', count(*),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM trace_tasks t
                                          WHERE t.job_name = c.job_name AND t.task_name = c.task_name))
FROM trace_instances c
UNION ALL
SELECT 'sensor_instance', count(*),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM trace_instances i WHERE i.worker_name = c.worker_name))
FROM trace_sensors c
UNION ALL
SELECT 'instance_sensor', count(*),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM trace_sensors s WHERE s.worker_name = c.worker_name))
FROM trace_instances c
UNION ALL
SELECT 'instance_machine', count(*),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM machine_specs m WHERE m.machine = c.machine))
FROM trace_instances c
"""

INTERVAL_ANOMALIES_SQL = """
WITH i AS (SELECT CASE WHEN isnan(start_time) THEN NULL ELSE start_time END AS s,
                  CASE WHEN isnan(end_time) THEN NULL ELSE end_time END AS e FROM trace_instances),
     t AS (SELECT job_name, CASE WHEN isnan(start_time) THEN NULL ELSE start_time END AS s,
                  CASE WHEN isnan(end_time) THEN NULL ELSE end_time END AS e FROM trace_tasks),
     j AS (SELECT job_name, CASE WHEN isnan(start_time) THEN NULL ELSE start_time END AS s FROM trace_jobs)
SELECT 'instance_open' AS "check", 'trace_instances' AS table_name,
       CAST(count(*) FILTER (WHERE s IS NOT NULL AND e IS NULL) AS BIGINT) AS rows FROM i
UNION ALL SELECT 'instance_no_start', 'trace_instances', count(*) FILTER (WHERE s IS NULL) FROM i
UNION ALL SELECT 'instance_reversed', 'trace_instances', count(*) FILTER (WHERE e < s) FROM i
UNION ALL SELECT 'task_never_started', 'trace_tasks', count(*) FILTER (WHERE s IS NULL) FROM t
UNION ALL SELECT 'task_reversed', 'trace_tasks', count(*) FILTER (WHERE e < s) FROM t
UNION ALL SELECT 'task_before_submit', 'trace_tasks',
                 (SELECT count(*) FROM t JOIN j ON t.job_name = j.job_name WHERE t.s < j.s)
UNION ALL SELECT 'job_no_submit', 'trace_jobs', count(*) FILTER (WHERE s IS NULL) FROM j
"""
