"""Per-pool half-hour GPU use and reservation kept current as worker and sensor records arrive.

New GPU worker intervals (from the stream-stream join) become usage events,
which feed the incremental bin statistics; after each micro-batch the
results table keyed by (gpu_type, bin_start) is rewritten from the bin
summaries. A late record updates its own bin and, through the offsets,
every later bin of its pool.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fleetcast.operators.intervals import gpu_worker_intervals, usage_events
from fleetcast.streaming.bin_state import IncrementalBinStats
from fleetcast.streaming.sources import read_trace_stream
from fleetcast.streaming.store import LatestSnapshot

USAGE_COLUMNS = ["gpu_type", "bin_start", "util_mean", "util_max", "plan_mean"]
RESULT_SCHEMA = T.StructType([
    T.StructField("gpu_type", T.StringType()), T.StructField("bin_start", T.LongType()),
    *(T.StructField(c, T.DoubleType()) for c in USAGE_COLUMNS[2:]),
])


def start_pool_levels(spark: SparkSession, instances_dir: str, sensors_dir: str, task_submits: DataFrame, state: str,
                      checkpoint: str, available_now: bool = True,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the job. ``task_submits`` holds the rows of :func:`fleetcast.operators.intervals.task_submit_times`."""
    instances = read_trace_stream(spark, instances_dir, "instance_table", max_files_per_trigger)
    sensors = read_trace_stream(spark, sensors_dir, "sensor_table", max_files_per_trigger)
    events = usage_events(gpu_worker_intervals(instances, sensors, task_submits))
    engine = IncrementalBinStats(spark, state)
    results = LatestSnapshot(spark, f"{state}/results", RESULT_SCHEMA)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        engine.apply(batch, batch_id)
        results.write(engine.stats().select(*USAGE_COLUMNS), batch_id)

    writer = events.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_pool_levels(spark: SparkSession, state: str) -> DataFrame:
    """Usage statistics per pool and bin from the current summaries."""
    return IncrementalBinStats(spark, state).stats().select(*USAGE_COLUMNS).where(F.col("util_max").isNotNull())
