"""Headerless trace CSV files read straight from storage.

The same rules as archive members: declared schema, no inference, null
tokens as NULL, lines with the wrong field count or a non-numeric value in
a numeric column set aside. Spark's text source splits the files across
tasks and treats LF and CR LF alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.sources import archives as arc
from fleetcast.sources.trace_tables import TABLE_COLUMNS


def _lines(spark: SparkSession, path: str) -> DataFrame:
    text = spark.read.text(path)
    return text.select(
        F.col("_metadata.file_path").alias("path"), F.lit(None).cast("bigint").alias("line_no"),
        F.col("value").alias("line"),
    )


def read_trace_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Typed rows of the headerless CSV file(s) at ``path`` for one raw table."""
    rows = arc.typed_rows(arc.classify(_lines(spark, path), table), table)
    return rows.select(*[name for name, _ in TABLE_COLUMNS[table]])


def rejected_csv_lines(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Lines of the file(s) at ``path`` that the declared schema rejects, with the reason."""
    return arc.rejected_rows(arc.classify(_lines(spark, path), table), table)
