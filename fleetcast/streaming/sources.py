"""Streaming reads of arriving trace files (Parquet files in a landing folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetcast.sources.trace_tables import clean, schema_of


def read_trace_stream(spark: SparkSession, folder: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows of ``table`` as its Parquet files arrive in ``folder`` (declared schema, NaN as NULL)."""
    reader = spark.readStream.schema(schema_of(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return clean(reader.parquet(folder), table)
