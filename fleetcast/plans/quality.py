"""Data-quality reports over the landed trace tables, as ``(spark, root)`` queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetcast.operators import quality
from fleetcast.sources.trace_tables import LANDED_NAMES, read_trace, schema_of


def trace_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    """Repeated rows, conflicting keys, null keys and NaN cells per raw table."""
    raw = {
        landed: spark.read.schema(schema_of(table)).parquet(f"{root}/{landed}.parquet")
        for table, landed in LANDED_NAMES.items()
    }
    return quality.trace_integrity_report(raw)


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    """Unmatched references per relation between the trace tables."""
    t = read_trace(spark, root)
    return quality.orphan_references(t.jobs, t.tasks, t.instances, t.sensors, t.machines)


def interval_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Open, reversed and out-of-order interval counts."""
    t = read_trace(spark, root)
    return quality.interval_anomalies(t.jobs, t.tasks, t.instances)


REFERENCE_SQL = {
    "trace_integrity_report": quality.TRACE_INTEGRITY_REPORT_SQL,
    "orphan_references": quality.ORPHAN_REFERENCES_SQL,
    "interval_anomalies": quality.INTERVAL_ANOMALIES_SQL,
}
