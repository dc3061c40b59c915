"""Half-hour pool statistics kept current as capacity events arrive, late ones included.

The state is the two-level scan of ``fleetcast.operators.levels`` split at
its natural seam:

* an append-only event store, partitioned by day, where identical events of a
  batch are one row with their number, and events that cancel are left out;
* per-(pool, bin) summaries: event count, net deltas, and count, sum and
  maximum of the levels local to the bin.

A late event changes the summary of its own bin only; later bins change
only through their offset, the sum of earlier net deltas, which is
recomputed from the summaries (one row per pool and half hour). So each
micro-batch rereads the events of the days it touches (partition pruning
on the store), rebuilds those bins' summaries, and reruns the cheap offset
step. A batch adds one file per pool and day, however many tasks write it. Results are exact whatever the batch sizes or arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetcast.operators.levels import bin_summaries, stats_from_summaries, tie_groups
from fleetcast.streaming.store import BatchStore, LatestSnapshot, day_of

EVENT_SCHEMA = T.StructType([
    T.StructField("gpu_type", T.StringType()),
    T.StructField("time", T.DoubleType()),
    T.StructField("kind", T.StringType()),
    T.StructField("d_util", T.DoubleType()),
    T.StructField("d_plan", T.DoubleType()),
    T.StructField("d_queue", T.DoubleType()),
    T.StructField("w", T.LongType()),
    T.StructField("day", T.LongType()),
])

SUMMARY_SCHEMA = T.StructType(
    [T.StructField("gpu_type", T.StringType()), T.StructField("bin_start", T.LongType()),
     T.StructField("n_events", T.LongType())]
    + [T.StructField(f"{stat}_{m}", T.LongType()) for m in ("u", "p", "q") for stat in ("net", "cnt", "lsum", "lmax")]
)


class IncrementalBinStats:
    """Event store plus bin summaries under ``root``."""

    def __init__(self, spark: SparkSession, root: str, bin_seconds: int = 1800):
        self.spark = spark
        self.bin_seconds = bin_seconds
        self.events = BatchStore(spark, f"{root}/events", EVENT_SCHEMA, partition_by=["day"])
        self.summaries = LatestSnapshot(spark, f"{root}/summaries", SUMMARY_SCHEMA)

    def apply(self, new_events: DataFrame, batch_id: int) -> None:
        """Add one batch of events (columns of the capacity event log, optional weight ``w``)."""
        if "w" not in new_events.columns:
            new_events = new_events.withColumn("w", F.lit(1).cast("bigint"))
        # Dealt by pool and day before they are counted, so that each of them fills one file.
        batch = new_events.where(F.col("time").isNotNull()).withColumn("day", day_of("time")).repartition("gpu_type", "day")
        counted = batch.groupBy("gpu_type", "day", "time", "kind", "d_util", "d_plan", "d_queue").agg(F.sum("w").cast("bigint").alias("w"))
        self.events.write(counted.where(F.col("w") != 0), batch_id)
        written = self._batch_events(batch_id)
        touched_days = written.select("gpu_type", "day").distinct()
        touched_bins = written.select(
            "gpu_type", (F.floor(F.col("time") / self.bin_seconds) * self.bin_seconds).cast("bigint").alias("bin_start")
        ).distinct()
        # Days are few, and naming them keeps the folders of all others unread.
        days = [row.day for row in written.select("day").distinct().collect()]
        history = self.events.read(upto=batch_id).where(F.col("day").isin(days)).join(F.broadcast(touched_days), ["gpu_type", "day"], "left_semi")
        fresh = bin_summaries(tie_groups(history, self.bin_seconds, weight="w")).join(
            F.broadcast(touched_bins), ["gpu_type", "bin_start"], "left_semi"
        )
        kept = self.summaries.read(before=batch_id).join(touched_bins, ["gpu_type", "bin_start"], "left_anti")
        self.summaries.write(kept.unionByName(fresh.select(*SUMMARY_SCHEMA.fieldNames())), batch_id)

    def _batch_events(self, batch_id: int) -> DataFrame:
        return self.events.read_batch(batch_id)

    def stats(self) -> DataFrame:
        """Current statistics per pool and bin holding events."""
        return stats_from_summaries(self.summaries.read())
