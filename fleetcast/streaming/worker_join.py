"""GPU worker intervals joined as worker and sensor records arrive.

Worker and sensor records may arrive in either order and days apart, and
no match may be lost, so the stream-stream join runs without a watermark:
both sides stay in the join state (use the RocksDB state store for large
state). Each match is emitted once; task plans come from a table of tasks
joined to their jobs. Output
is appended to a Parquet table, and the stream's checkpoint makes a
restart resume without losing or repeating rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetcast.operators.intervals import gpu_worker_intervals
from fleetcast.streaming.sources import read_trace_stream


def start_worker_sensor_join(spark: SparkSession, instances_dir: str, sensors_dir: str, task_submits: DataFrame,
                             out: str, checkpoint: str, available_now: bool = True,
                             max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the join; with ``available_now`` it processes what has arrived and stops.

    ``task_submits`` holds the rows of :func:`fleetcast.operators.intervals.task_submit_times`.
    """
    instances = read_trace_stream(spark, instances_dir, "instance_table", max_files_per_trigger)
    sensors = read_trace_stream(spark, sensors_dir, "sensor_table", max_files_per_trigger)
    joined = gpu_worker_intervals(instances, sensors, task_submits)
    writer = joined.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(out)


def read_joined(spark: SparkSession, out: str) -> DataFrame:
    """The joined rows appended so far."""
    return spark.read.parquet(out).select(
        "worker_name", "job_name", "task_name", "gpu_type", "start_time", "end_time", "util", "plan"
    )
