"""From raw trace rows to intervals and signed capacity events.

* ``task_submit_times``: every task with its job's submit time (left join).
* ``gpu_worker_intervals``: worker runs with their sensor utilisation and the
  task's GPU plan, restricted to GPU workers with closed intervals. The tasks
  come joined to their jobs, so a job with two rows counts its workers twice.
* ``queue_intervals``: for each GPU task, the wait from job submit to task start.
* ``capacity_event_log``: one signed delta event per interval end, the input
  of the sweep line that rebuilds running levels.

Join keys match by plain SQL equality: a NULL key never matches. Repeated
rows on either side multiply, as in any equi-join; nothing is deduplicated.
Skewed join keys (one job can own a tenth of all workers) are split at
runtime by adaptive execution's skew-join handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcast.functions.columns import nan_to_null, pool_or_default
from fleetcast.sqltext import nn


def _null_double():
    return F.lit(None).cast("double")


def task_submit_times(tasks: DataFrame, jobs: DataFrame) -> DataFrame:
    """Left join of tasks to jobs on ``job_name``; adds ``job_submit_time``."""
    submits = jobs.select("job_name", nan_to_null("start_time").alias("job_submit_time"))
    return tasks.join(submits, "job_name", "left").select(
        "job_name",
        "task_name",
        pool_or_default("gpu_type").alias("gpu_type"),
        nan_to_null("plan_gpu").alias("plan_gpu"),
        nan_to_null("start_time").alias("start_time"),
        "job_submit_time",
    )


def gpu_worker_intervals(instances: DataFrame, sensors: DataFrame, task_submits: DataFrame) -> DataFrame:
    """GPU worker runs with pool, utilisation and reservation (percent, 100 = one GPU).

    Instances inner-join sensors on ``worker_name`` (a worker without a
    sensor row is dropped), then left-join the rows of :func:`task_submit_times` on the
    instance's ``(job_name, task_name)``. Rows with ``plan_gpu > 0 OR gpu_wrk_util > 0``
    and both interval ends present are kept.
    """
    inst = instances.select(
        "worker_name", "job_name", "task_name",
        nan_to_null("start_time").alias("start_time"),
        nan_to_null("end_time").alias("end_time"),
    )
    sens = sensors.select("worker_name", nan_to_null("gpu_wrk_util").alias("gpu_wrk_util"))
    plans = task_submits.select("job_name", "task_name", "plan_gpu", "gpu_type")
    joined = inst.join(sens, "worker_name", "inner").join(plans, ["job_name", "task_name"], "left")
    return joined.where(
        ((F.col("plan_gpu") > 0) | (F.col("gpu_wrk_util") > 0))
        & F.col("start_time").isNotNull()
        & F.col("end_time").isNotNull()
    ).select(
        "worker_name",
        "job_name",
        "task_name",
        pool_or_default("gpu_type").alias("gpu_type"),
        "start_time",
        "end_time",
        F.coalesce("gpu_wrk_util", F.lit(0.0)).alias("util"),
        F.col("plan_gpu").alias("plan"),
    )


def queue_intervals(task_submits: DataFrame) -> DataFrame:
    """GPU tasks (``plan_gpu > 0``) with the interval their demand waits in the queue.

    ``demand`` is per task: the requested instance count is not multiplied in.
    """
    return task_submits.where(F.col("plan_gpu") > 0).select(
        "job_name",
        "task_name",
        "gpu_type",
        F.col("plan_gpu").alias("demand"),
        F.col("job_submit_time").alias("submit_time"),
        "start_time",
    )


def _event(time, kind, d_util, d_plan, d_queue):
    return F.struct(
        time.alias("time"), F.lit(kind).alias("kind"),
        d_util.alias("d_util"), d_plan.alias("d_plan"), d_queue.alias("d_queue"),
    )


def usage_events(workers: DataFrame) -> DataFrame:
    """Two events per worker run: ``+util, +plan`` at start, the negation at end."""
    u, p = F.col("util"), F.col("plan")
    return workers.select(
        "gpu_type",
        F.inline(F.array(
            _event(F.col("start_time"), "start", u, p, _null_double()),
            _event(F.col("end_time"), "end", -u, -p, _null_double()),
        )),
    ).withColumn("source", F.lit("usage"))


def queue_events(queue: DataFrame) -> DataFrame:
    """Two events per queued task: ``+demand`` at submit, ``-demand`` at start."""
    d = F.col("demand")
    return queue.select(
        "gpu_type",
        F.inline(F.array(
            _event(F.col("submit_time"), "start", _null_double(), _null_double(), d),
            _event(F.col("start_time"), "end", _null_double(), _null_double(), -d),
        )),
    ).withColumn("source", F.lit("queue"))


def capacity_event_log(workers: DataFrame, queue: DataFrame) -> DataFrame:
    """Union of usage and queue events; events without a time are dropped.

    Dropping the event rather than its interval keeps a task that never
    starts in the queue for good.
    """
    events = usage_events(workers).unionByName(queue_events(queue))
    return events.where(F.col("time").isNotNull()).select(
        "gpu_type", "time", "source", "kind", "d_util", "d_plan", "d_queue"
    )


# Reference statements (DuckDB dialect) over the raw tables.

TASK_SUBMIT_TIMES_SQL = f"""
SELECT t.job_name, t.task_name, coalesce(t.gpu_type, 'MISC') AS gpu_type,
       {nn('t.plan_gpu')} AS plan_gpu, {nn('t.start_time')} AS start_time,
       {nn('j.start_time')} AS job_submit_time
FROM trace_tasks t LEFT JOIN trace_jobs j ON t.job_name = j.job_name
"""

GPU_WORKER_INTERVALS_SQL = f"""
SELECT i.worker_name, i.job_name, i.task_name, coalesce(t.gpu_type, 'MISC') AS gpu_type,
       {nn('i.start_time')} AS start_time, {nn('i.end_time')} AS end_time,
       coalesce({nn('s.gpu_wrk_util')}, 0.0) AS util, t.plan_gpu AS plan
FROM trace_instances i
JOIN trace_sensors s ON i.worker_name = s.worker_name
LEFT JOIN task_submit_times t ON i.job_name = t.job_name AND i.task_name = t.task_name
WHERE (t.plan_gpu > 0 OR {nn('s.gpu_wrk_util')} > 0)
  AND {nn('i.start_time')} IS NOT NULL AND {nn('i.end_time')} IS NOT NULL
"""

QUEUE_INTERVALS_SQL = """
SELECT job_name, task_name, gpu_type, plan_gpu AS demand, job_submit_time AS submit_time, start_time
FROM task_submit_times WHERE plan_gpu > 0
"""

CAPACITY_EVENT_LOG_SQL = """
SELECT * FROM (
  SELECT gpu_type, start_time AS time, 'usage' AS source, 'start' AS kind,
         util AS d_util, plan AS d_plan, CAST(NULL AS DOUBLE) AS d_queue FROM gpu_worker_intervals
  UNION ALL
  SELECT gpu_type, end_time, 'usage', 'end', -util, -plan, CAST(NULL AS DOUBLE) FROM gpu_worker_intervals
  UNION ALL
  SELECT gpu_type, submit_time, 'queue', 'start', CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), demand
  FROM queue_intervals
  UNION ALL
  SELECT gpu_type, start_time, 'queue', 'end', CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), -demand
  FROM queue_intervals
) e WHERE time IS NOT NULL
"""

# Named stages, in dependency order, for composing later statements.
EVENT_CTES = [
    ("task_submit_times", TASK_SUBMIT_TIMES_SQL),
    ("gpu_worker_intervals", GPU_WORKER_INTERVALS_SQL),
    ("queue_intervals", QUEUE_INTERVALS_SQL),
    ("capacity_event_log", CAPACITY_EVENT_LOG_SQL),
]
