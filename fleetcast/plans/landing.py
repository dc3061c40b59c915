"""Landing delivered trace archives as typed tables, as ``(spark, root)`` queries.

``land_archives`` is the batch job: it unpacks every archive once (the
unpacked lines are checkpointed, so the five tables, the quarantine and the
report all read them without decompressing again), writes each raw table
as Parquet, skips archives that were landed before, quarantines rejected lines
with their path and line number, and reports per archive what was read,
kept and rejected. An unreadable archive is reported and skipped; a failure
while writing one table is reported and does not stop the others.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.plans.features import FeaturePipeline, write_feature_table
from fleetcast.session import checkpoint_root, scratch_path
from fleetcast.sources import archives as arc
from fleetcast.sources.feature_files import read_features_parquet
from fleetcast.sources.trace_tables import LANDED_NAMES, TABLE_COLUMNS, TRACE_ORDER, TraceTables, clean
from fleetcast.streaming.store import completed_attempts, new_attempt

log = logging.getLogger(__name__)

RAW_TABLES = list(TABLE_COLUMNS)


def read_archives(spark: SparkSession, root: str) -> DataFrame:
    """The delivered archives table ``<root>/trace_archives.parquet``."""
    return spark.read.parquet(f"{root}/trace_archives.parquet")


def unpacked(spark: SparkSession, root: str, checkpoint: bool = False) -> DataFrame:
    df = arc.unpack_archives(read_archives(spark, root))
    if checkpoint:
        checkpoint_root(spark)
        df = df.checkpoint(eager=True)
    return df


def classified_lines(lines: DataFrame, table: str) -> DataFrame:
    return arc.classify(arc.lines_of_table(lines, table), table)


def parsed_table(lines: DataFrame, table: str) -> DataFrame:
    return arc.typed_rows(classified_lines(lines, table), table)


def all_rejected(lines: DataFrame) -> DataFrame:
    return arc.rejected_rows(arc.classify_all(lines))


def landing_report(unpacked_rows: DataFrame) -> DataFrame:
    """Per archive: table_name, lines, parsed_rows, rejected_rows and status."""
    lines = arc.classify_all(arc.member_lines(unpacked_rows))
    accepted = lines.where(F.col("reason").isNull()).groupBy("path").agg(F.count(F.lit(1)).alias("parsed_rows"))
    report = arc.archive_summaries(unpacked_rows).join(accepted, "path", "left")
    landed = F.col("status") == "landed"
    parsed = F.when(landed, F.coalesce(F.col("parsed_rows"), F.lit(0)))
    return report.select(
        "path",
        F.when(landed, F.col("table_name")).alias("table_name"),
        F.when(landed, F.col("lines")).cast("bigint").alias("lines"),
        parsed.cast("bigint").alias("parsed_rows"),
        (F.col("lines") - parsed).cast("bigint").alias("rejected_rows"),
        "status",
    )


def read_landed(spark: SparkSession, out: str, name: str) -> DataFrame:
    """A table written by ``land_archives`` under ``out``: the rows of every completed delivery.

    A delivery is complete once its report is written, which happens last.
    """
    reported = set(completed_attempts(spark, f"{out}/landing_report"))
    paths = [f"{out}/{name}/{attempt}" for attempt in completed_attempts(spark, f"{out}/{name}") if attempt in reported]
    if not paths:
        raise FileNotFoundError(f"{out}/{name} has not been landed")
    return spark.read.parquet(*paths)


def land_archives(spark: SparkSession, archives: DataFrame, out: str) -> tuple[DataFrame, dict[str, str]]:
    """Land a delivery of archives under ``out``: five typed tables, ``rejected_lines`` and ``landing_report``.

    Archives are known by their path. Those that an earlier delivery landed are skipped,
    and the rest are appended; nothing already written is changed. Archives whose table
    could not be written are reported as ``failed`` and land with the next delivery.
    Returns the report on the given archives, and the outcome per table: ``landed``,
    ``already_landed`` when nothing was new, or ``failed: <error>``.
    """
    checkpoint_root(spark)
    earlier = None
    if completed_attempts(spark, f"{out}/landing_report"):
        earlier = read_landed(spark, out, "landing_report").where(F.col("status") == "landed").join(archives.select("path").distinct(), "path", "left_semi")
        archives = archives.join(earlier.select("path"), "path", "left_anti")
    rows = arc.unpack_archives(archives).checkpoint(eager=True)
    lines = arc.member_lines(rows)
    new_tables = {r["table_name"] for r in arc.archive_summaries(rows).select("table_name").distinct().collect()}
    delivery, outcome = new_attempt(), {}
    for table in RAW_TABLES:
        target = f"{out}/{LANDED_NAMES[table]}"
        if table not in new_tables and completed_attempts(spark, target):
            outcome[table] = "already_landed"
            continue
        try:
            parsed_table(lines, table).write.mode("errorifexists").parquet(f"{target}/{delivery}")
            outcome[table] = "landed"
        except Exception as err:  # one table's failure must not stop the others
            log.error("landing %s failed: %s", table, err)
            outcome[table] = f"failed: {type(err).__name__}"
    failed = F.col("table_name").isin(*(t for t, result in outcome.items() if result.startswith("failed")))
    # Lines of a failed table come again with its archives.
    all_rejected(lines).where(~failed).write.mode("errorifexists").parquet(f"{out}/rejected_lines/{delivery}")
    report = landing_report(rows).withColumn("status", F.when(failed, F.lit("failed")).otherwise(F.col("status")))
    report.write.mode("errorifexists").parquet(f"{out}/landing_report/{delivery}")
    report = spark.read.parquet(f"{out}/landing_report/{delivery}")
    for path in report.where(F.col("status") == "unreadable").select("path").toLocalIterator():
        log.warning("unreadable archive: %s", path["path"])
    return report if earlier is None else earlier.unionByName(report), outcome


def land_delivery(spark: SparkSession, archives: DataFrame, out: str) -> DataFrame:
    """Land a delivery by :func:`land_archives` and report what it changed.

    One row per archive: path, status (``landed``, ``already_landed``, ``unreadable`` or ``failed``),
    table_name, added_rows, and table_rows, the rows of that table after the delivery. The report
    is on the tables as they stand now; later deliveries do not change it.
    """
    landed_before = spark.createDataFrame([], "path string, before boolean")
    if completed_attempts(spark, f"{out}/landing_report"):
        reports = read_landed(spark, out, "landing_report").where("status = 'landed'")
        landed_before = reports.select("path", F.lit(True).alias("before")).distinct()
    report, _ = land_archives(spark, archives, out)
    sizes = None
    for table in RAW_TABLES:
        rows = read_landed(spark, out, LANDED_NAMES[table]).agg(F.count(F.lit(1)).alias("table_rows")).withColumn("table_name", F.lit(table))
        sizes = rows if sizes is None else sizes.unionByName(rows)
    status = F.when(F.col("before"), "already_landed").otherwise(F.col("status"))
    return report.join(landed_before, "path", "left").join(F.broadcast(sizes), "table_name", "left").select(
        "path", status.alias("status"), "table_name",
        F.when(status == "landed", F.col("parsed_rows")).otherwise(0).cast("bigint").alias("added_rows"), "table_rows",
    )


def feature_table_from_archives(spark: SparkSession, archives: DataFrame, out: str) -> DataFrame:
    """Land a delivery under ``out`` and build the feature table from all rows landed there.

    Bad lines go to ``rejected_lines`` and unreadable archives to ``landing_report``. The feature
    table replaces an earlier one under ``out/features`` and is returned as read back from there.
    """
    land_archives(spark, archives, out)
    tables = TraceTables(*(clean(read_landed(spark, out, LANDED_NAMES[t]), t) for t in TRACE_ORDER))
    paths = write_feature_table(FeaturePipeline(tables).features, f"{out}/features")
    return read_features_parquet(spark, paths["parquet"])


# Query functions.

def archive_member_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw text lines of every readable archive member, with their position."""
    return arc.member_lines(unpacked(spark, root))


def delivered_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Typed rows of one raw table's members; lines of other tables are not unpacked."""
    return parsed_table(arc.member_lines(arc.unpack_archives(read_archives(spark, root), table)), table)


def parse_job_lines(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of the job_table members."""
    return delivered_table(spark, root, "job_table")


def parse_task_lines(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of the task_table members."""
    return delivered_table(spark, root, "task_table")


def parse_instance_lines(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of the instance_table members."""
    return delivered_table(spark, root, "instance_table")


def parse_sensor_lines(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of the sensor_table members."""
    return delivered_table(spark, root, "sensor_table")


def parse_machine_lines(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of the machine_spec members."""
    return delivered_table(spark, root, "machine_spec")


def rejected_lines_report(spark: SparkSession, root: str) -> DataFrame:
    """Every delivered line that cannot be read under the declared schema, with the reason."""
    return all_rejected(arc.member_lines(unpacked(spark, root)))


def archive_landing(spark: SparkSession, root: str) -> DataFrame:
    """Land all archives into a fresh folder under the checkpoint root; return the per-archive report."""
    report, _ = land_archives(spark, read_archives(spark, root), scratch_path(spark, "landing"))
    return report


def delivery_to_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """The feature table of a delivery of raw archives, landed into a fresh folder under the checkpoint root."""
    return feature_table_from_archives(spark, read_archives(spark, root), scratch_path(spark, "delivery"))
