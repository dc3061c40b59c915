"""The stored feature table kept current as raw trace rows arrive.

The five raw tables arrive as streams (late rows included). Each
micro-batch:

1. stores the new raw rows (per-batch folders), with the columns that features come from;
2. finds what they touch: the (job, task) keys of new instances, tasks,
   sensors (through their workers) and jobs (through their tasks: a second row
   of a job counts its workers again), and the job names of new tasks and jobs;
3. recomputes the usage and queue events of just those keys from the rows
   seen before and the rows seen now, and feeds the difference (+1 for new
   events, -1 for retracted ones: a late task row moves its workers' events
   to their real pool) into the incremental half-hour statistics;
4. rebuilds the feature table from those statistics (one row per pool and
   half hour: dense panel, shifts, trims), since a late row can move gaps,
   targets and the global warm-up and warm-down trims;
5. merges it into the stored table by (gpu_type, datetime): changed or new
   rows are upserted and vanished rows deleted.

The stored table is a change log; its current state is the latest version of
each key. A replayed batch writes new attempt
folders that supersede its earlier ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fleetcast.operators import intervals
from fleetcast.plans.features import FeaturePipeline
from fleetcast.sources.feature_files import FEATURE_SCHEMA
from fleetcast.sources.trace_tables import TraceTables, schema_of
from fleetcast.streaming.bin_state import IncrementalBinStats
from fleetcast.streaming.sources import read_trace_stream
from fleetcast.streaming.store import BatchStore

KEY = ["gpu_type", "datetime"]
CHANGE_SCHEMA = T.StructType([T.StructField("op", T.StringType()), *FEATURE_SCHEMA.fields])
#: The raw tables, in the order of :class:`TraceTables`, and the columns that features come from.
RAW_COLUMNS = {
    "job_table": ["job_name", "start_time"],
    "task_table": ["job_name", "task_name", "start_time", "plan_gpu", "gpu_type"],
    "instance_table": ["job_name", "task_name", "worker_name", "start_time", "end_time"],
    "sensor_table": ["worker_name", "gpu_wrk_util"],
    "machine_spec": ["machine", "gpu_type", "cap_gpu"],
}


def raw_schema(table: str) -> T.StructType:
    """The schema of a raw table as it is stored here."""
    return T.StructType([schema_of(table)[name] for name in RAW_COLUMNS[table]])


def current_table(changes: DataFrame) -> DataFrame:
    """Latest version of each key that is not deleted."""
    latest = Window.partitionBy(*KEY).orderBy(F.desc("batch"))
    return changes.select("*", F.row_number().over(latest).alias("_v")).where(
        (F.col("_v") == 1) & (F.col("op") == "upsert")
    ).select(*FEATURE_SCHEMA.fieldNames())


def merge_changes(current: DataFrame, fresh: DataFrame) -> DataFrame:
    """Upserts for new or changed rows and deletes for rows no longer present."""
    values = [c for c in FEATURE_SCHEMA.fieldNames() if c not in KEY]
    old = current.select(*KEY, F.struct(*values).alias("_old"))
    new = fresh.select(*KEY, F.struct(*values).alias("_new"))
    both = old.join(new, KEY, "full")
    changed = both.where(F.col("_old").isNull() | F.col("_new").isNull() | ~F.col("_old").eqNullSafe(F.col("_new")))
    upserts = changed.where(F.col("_new").isNotNull()).select(F.lit("upsert").alias("op"), *KEY, "_new.*")
    deletes = changed.where(F.col("_new").isNull()).select(
        F.lit("delete").alias("op"), *KEY, *(F.lit(None).cast(FEATURE_SCHEMA[c].dataType).alias(c) for c in values)
    )
    return upserts.unionByName(deletes)


def _events_for(tables: TraceTables, task_keys: DataFrame, job_names: DataFrame) -> DataFrame:
    """Usage events of the (job, task) keys and queue events of the job names, from ``tables``."""
    keys = ["job_name", "task_name"]
    instances = tables.instances.join(task_keys, keys, "left_semi")
    sensors = tables.sensors.join(instances.select("worker_name").distinct(), "worker_name", "left_semi")
    tasks = tables.tasks.join(task_keys, keys, "left_semi")
    jobs = tables.jobs.join(task_keys.select("job_name").distinct(), "job_name", "left_semi")
    usage = intervals.usage_events(intervals.gpu_worker_intervals(instances, sensors, intervals.task_submit_times(tasks, jobs)))
    queued = intervals.queue_intervals(intervals.task_submit_times(
        tables.tasks.join(job_names, "job_name", "left_semi"), tables.jobs.join(job_names, "job_name", "left_semi")
    ))
    events = usage.unionByName(intervals.queue_events(queued))
    return events.where(F.col("time").isNotNull()).drop("source")


def event_delta(old: TraceTables, now: TraceTables, new: TraceTables) -> DataFrame:
    """Capacity events added (+1) and retracted (-1) by the ``new`` rows, with weight ``w``."""
    keys = ["job_name", "task_name"]
    sensor_keys = now.instances.join(new.sensors.select("worker_name").distinct(), "worker_name", "left_semi")
    job_keys = now.tasks.join(new.jobs.select("job_name").distinct(), "job_name", "left_semi")
    task_keys = (new.instances.select(*keys).unionByName(new.tasks.select(*keys))
                 .unionByName(sensor_keys.select(*keys)).unionByName(job_keys.select(*keys)).distinct())
    job_names = new.tasks.select("job_name").unionByName(new.jobs.select("job_name")).distinct()
    added = _events_for(now, task_keys, job_names).withColumn("w", F.lit(1).cast("bigint"))
    removed = _events_for(old, task_keys, job_names).withColumn("w", F.lit(-1).cast("bigint"))
    return added.unionByName(removed)


def start_feature_refresh(spark: SparkSession, folders: dict[str, str], state: str, checkpoint: str,
                          available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """``folders`` maps each raw table (job_table, ...) to the folder its Parquet files arrive in."""
    tagged = [
        read_trace_stream(spark, folders[t], t, max_files_per_trigger).select(
            F.lit(t).alias("table"), F.to_json(F.struct(*RAW_COLUMNS[t])).alias("payload")
        )
        for t in RAW_COLUMNS
    ]
    arrivals = reduce(DataFrame.unionByName, tagged)
    raw = {t: BatchStore(spark, f"{state}/raw/{t}", raw_schema(t)) for t in RAW_COLUMNS}
    changes = BatchStore(spark, f"{state}/table", CHANGE_SCHEMA)
    bins = IncrementalBinStats(spark, f"{state}/bins")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        for t in RAW_COLUMNS:
            rows = batch.where(F.col("table") == t).select(F.from_json("payload", raw_schema(t)).alias("r")).select("r.*")
            raw[t].write(rows, batch_id)

        def tables(**bounds) -> TraceTables:
            return TraceTables(*(raw[t].read(**bounds) for t in RAW_COLUMNS))

        new = TraceTables(*(raw[t].read_batch(batch_id) for t in RAW_COLUMNS))
        bins.apply(event_delta(tables(before=batch_id), tables(upto=batch_id), new), batch_id)
        fresh = FeaturePipeline(tables(upto=batch_id), bin_stats=bins.stats()).features
        changes.write(merge_changes(current_table_of(changes, before=batch_id), fresh), batch_id)

    writer = arrivals.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_table_of(changes: BatchStore, before: int | None = None) -> DataFrame:
    return current_table(changes.read(before=before, with_batch=True))


def stored_feature_table(spark: SparkSession, state: str) -> DataFrame:
    """The stored feature table's current state."""
    return current_table_of(BatchStore(spark, f"{state}/table", CHANGE_SCHEMA))
