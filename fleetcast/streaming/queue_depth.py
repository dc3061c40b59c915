"""Mean queued GPUs per pool and half hour, kept current as task and job records arrive.

Queue events come from the left join of tasks to jobs: one start event per
matching job row with a submit time, and ``max(k, 1)`` end events per task
that started, ``k`` being the job rows of its name. Rows only ever arrive,
so the event multiset only grows, and each micro-batch can emit exactly the
events it adds:

* new tasks joined to all job rows seen so far (their starts), with
  ``max(k_all, 1)`` end events each;
* earlier tasks joined to the new job rows (the submit times they were
  missing), with ``max(k_old + k_new, 1) - max(k_old, 1)`` extra end events.

Those events feed the incremental bin statistics; tasks and jobs are kept
in per-batch stores so a replayed batch rewrites its own rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fleetcast.functions.columns import pool_or_default
from fleetcast.streaming.bin_state import IncrementalBinStats
from fleetcast.streaming.sources import read_trace_stream
from fleetcast.streaming.store import BatchStore, LatestSnapshot

TASK_SCHEMA = T.StructType([
    T.StructField("job_name", T.StringType()), T.StructField("gpu_type", T.StringType()),
    T.StructField("demand", T.DoubleType()), T.StructField("start_time", T.DoubleType()),
])
RESULT_SCHEMA = T.StructType([
    T.StructField("gpu_type", T.StringType()), T.StructField("bin_start", T.LongType()),
    T.StructField("queue_mean", T.DoubleType()), T.StructField("n_queue_events", T.LongType()),
])
JOB_SCHEMA = T.StructType([T.StructField("job_name", T.StringType()), T.StructField("submit_time", T.DoubleType())])


def _event(df: DataFrame, time: str, kind: str, sign: float, weight) -> DataFrame:
    null = F.lit(None).cast("double")
    return df.select(
        "gpu_type", F.col(time).alias("time"), F.lit(kind).alias("kind"), null.alias("d_util"), null.alias("d_plan"),
        (F.lit(sign) * F.col("demand")).alias("d_queue"), weight.cast("bigint").alias("w"),
    )


def queue_event_delta(new_tasks: DataFrame, new_jobs: DataFrame, old_tasks: DataFrame, old_jobs: DataFrame) -> DataFrame:
    """Queue events added by one batch of task and job rows."""
    k_old = old_jobs.groupBy("job_name").agg(F.count(F.lit(1)).alias("k_old"))
    k_new = new_jobs.groupBy("job_name").agg(F.count(F.lit(1)).alias("k_new"))
    all_jobs = old_jobs.unionByName(new_jobs)
    submits_all = all_jobs.where(F.col("submit_time").isNotNull())
    submits_new = new_jobs.where(F.col("submit_time").isNotNull())
    starts_new = _event(new_tasks.join(submits_all, "job_name"), "submit_time", "start", 1.0, F.lit(1))
    k_all = k_old.join(k_new, "job_name", "full").select(
        "job_name", (F.coalesce("k_old", F.lit(0)) + F.coalesce("k_new", F.lit(0))).alias("k")
    )
    ended_new = new_tasks.where(F.col("start_time").isNotNull()).join(k_all, "job_name", "left")
    ends_new = _event(ended_new, "start_time", "end", -1.0, F.greatest(F.coalesce("k", F.lit(0)), F.lit(1)))
    starts_old = _event(old_tasks.join(submits_new, "job_name"), "submit_time", "start", 1.0, F.lit(1))
    extra = (F.greatest(F.coalesce("k_old", F.lit(0)) + F.col("k_new"), F.lit(1))
             - F.greatest(F.coalesce("k_old", F.lit(0)), F.lit(1)))
    ended_old = (old_tasks.where(F.col("start_time").isNotNull()).join(k_new, "job_name")
                 .join(k_old, "job_name", "left").withColumn("_extra", extra).where(F.col("_extra") > 0))
    ends_old = _event(ended_old, "start_time", "end", -1.0, F.col("_extra"))
    return starts_new.unionByName(ends_new).unionByName(starts_old).unionByName(ends_old)


def start_queue_depth(spark: SparkSession, tasks_dir: str, jobs_dir: str, state: str, checkpoint: str,
                      available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    tasks = read_trace_stream(spark, tasks_dir, "task_table", max_files_per_trigger).where(F.col("plan_gpu") > 0)
    jobs = read_trace_stream(spark, jobs_dir, "job_table", max_files_per_trigger)
    null_s, null_d = F.lit(None).cast("string"), F.lit(None).cast("double")
    both = tasks.select(
        F.lit("task").alias("src"), "job_name", pool_or_default("gpu_type").alias("gpu_type"),
        F.col("plan_gpu").alias("demand"), "start_time", null_d.alias("submit_time"),
    ).unionByName(jobs.select(
        F.lit("job").alias("src"), "job_name", null_s.alias("gpu_type"), null_d.alias("demand"),
        null_d.alias("start_time"), F.col("start_time").alias("submit_time"),
    ))
    task_store = BatchStore(spark, f"{state}/tasks", TASK_SCHEMA)
    job_store = BatchStore(spark, f"{state}/jobs", JOB_SCHEMA)
    engine = IncrementalBinStats(spark, f"{state}/bins")
    results = LatestSnapshot(spark, f"{state}/results", RESULT_SCHEMA)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        task_store.write(batch.where(F.col("src") == "task"), batch_id)
        job_store.write(batch.where(F.col("src") == "job"), batch_id)
        fresh_tasks = task_store.read_batch(batch_id)
        fresh_jobs = job_store.read_batch(batch_id)
        delta = queue_event_delta(fresh_tasks, fresh_jobs, task_store.read(before=batch_id),
                                  job_store.read(before=batch_id))
        engine.apply(delta, batch_id)
        results.write(current_queue_depth_from(engine), batch_id)

    writer = both.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_queue_depth_from(engine: IncrementalBinStats) -> DataFrame:
    return engine.stats().select("gpu_type", "bin_start", "queue_mean", F.col("n_events").alias("n_queue_events"))


def current_queue_depth(spark: SparkSession, state: str) -> DataFrame:
    """Queue statistics per pool and bin from the current summaries."""
    return current_queue_depth_from(IncrementalBinStats(spark, f"{state}/bins"))
