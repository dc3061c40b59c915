"""Trace archives ingested as they arrive in a landing folder, each exactly once.

Archives come as a stream of paths and contents, such as that of
:func:`archive_files`, which reads a landing folder oldest first. Each
micro-batch skips paths already reported, unpacks the rest with the batch
landing code, appends typed rows to the five tables and rejected lines to
the quarantine, and appends one report row per archive. Every store is
written per batch, so a batch replayed after a stop rewrites its own
output, and the stream checkpoint keeps the set of files already seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fleetcast.plans import landing
from fleetcast.sources import archives as arc
from fleetcast.sources.trace_tables import LANDED_NAMES, TABLE_COLUMNS, schema_of
from fleetcast.streaming.store import BatchStore

REPORT_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("table_name", T.StringType()),
    T.StructField("lines", T.LongType()), T.StructField("parsed_rows", T.LongType()),
    T.StructField("rejected_rows", T.LongType()), T.StructField("status", T.StringType()),
])
# The binaryFile source's columns.
FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()), T.StructField("content", T.BinaryType()),
])
REJECTED_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("table_name", T.StringType()),
    T.StructField("line_no", T.LongType()), T.StructField("reason", T.StringType()),
    T.StructField("line", T.StringType()),
])


def _typed_schema(table: str) -> T.StructType:
    return T.StructType([T.StructField("source_path", T.StringType()), T.StructField("line_no", T.LongType()),
                         *schema_of(table).fields])


def stores(spark: SparkSession, out: str) -> dict[str, BatchStore]:
    found = {t: BatchStore(spark, f"{out}/{LANDED_NAMES[t]}", _typed_schema(t)) for t in TABLE_COLUMNS}
    found["rejected_lines"] = BatchStore(spark, f"{out}/rejected_lines", REJECTED_SCHEMA)
    found["report"] = BatchStore(spark, f"{out}/landing_report", REPORT_SCHEMA)
    return found


def archive_files(spark: SparkSession, base: str, pattern: str = "landing/*/*.tar.gz", max_files_per_trigger: int | None = None) -> DataFrame:
    """Archives matching ``base/pattern`` as they arrive: path, relative to ``base``, and content."""
    reader = spark.readStream.format("binaryFile").schema(FILE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(f"{base.rstrip('/')}/{pattern}").select(arc.relative_path(F.col("path"), base).alias("path"), "content")


def start_archive_ingest(archives: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Ingest a stream of archives (path, content) into the tables under ``out``."""
    spark = archives.sparkSession
    out_stores = stores(spark, out)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        seen = out_stores["report"].read(before=batch_id).select("path")
        todo = batch.select("path", "content").join(seen, "path", "left_anti")
        rows = arc.unpack_archives(todo).persist()
        lines = arc.member_lines(rows)
        for table in TABLE_COLUMNS:
            out_stores[table].write(landing.parsed_table(lines, table), batch_id)
        out_stores["rejected_lines"].write(landing.all_rejected(lines), batch_id)
        out_stores["report"].write(landing.landing_report(rows), batch_id)
        rows.unpersist()

    writer = archives.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingest_report(spark: SparkSession, out: str) -> DataFrame:
    """One report row per distinct archive path ingested so far."""
    return stores(spark, out)["report"].read().dropDuplicates(["path"])
