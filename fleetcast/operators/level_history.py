"""GPU use percentiles of any period, from one stored summary per pool and half hour.

A summary holds the number of levels, the highest one, and a KLL sketch of all.
Sketches merge, so the percentiles of a day, a week or a month come from the
summaries of its half hours, and the events behind them are not read again.
``SKETCH_SIZE`` keeps the rank of a percentile within half a percent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetcast.functions.calendar import CLUSTER_TZ
from fleetcast.functions.columns import local_wall_clock
from fleetcast.operators.levels import BIN_SECONDS

SKETCH_SIZE = 1000
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def half_hour_summaries(running_levels: DataFrame) -> DataFrame:
    """Per pool and half hour with a GPU use level: gpu_type, bin_start, n, max_level, sketch."""
    bin_start = (F.floor(F.col("time") / BIN_SECONDS) * BIN_SECONDS).cast("bigint")
    return running_levels.where(F.col("gpu_util").isNotNull()).groupBy("gpu_type", bin_start.alias("bin_start")).agg(
        F.count(F.lit(1)).alias("n"), F.max("gpu_util").alias("max_level"), F.kll_sketch_agg_double("gpu_util", SKETCH_SIZE).alias("sketch"))


def merged_summaries(summaries: DataFrame, *by: Column | str) -> DataFrame:
    """Summaries of any groups of half hours, or of summaries merged before."""
    return summaries.groupBy(*by).agg(F.sum("n").alias("n"), F.max("max_level").alias("max_level"), F.kll_merge_agg_double("sketch").alias("sketch"))


def trailing_levels(summaries: DataFrame, days: int = 7, tz: str = CLUSTER_TZ) -> DataFrame:
    """Per pool and local date: number of levels, maximum and percentiles over that date and the ``days - 1`` before it.

    Dates run from the pool's first to its last with a level; those without any in their days are left out.
    """
    daily = merged_summaries(summaries, "gpu_type", local_wall_clock("bin_start", tz).cast("date").alias("day"))
    # One row per pool and day, so the window is bounded by the trace's time span.
    daily = daily.withColumn("last", F.max("day").over(Window.partitionBy("gpu_type")))
    reached = F.sequence("day", F.least("last", F.date_add("day", days - 1)))
    periods = merged_summaries(daily.withColumn("date", F.explode(reached)), "gpu_type", "date")
    return periods.select("gpu_type", "date", "n", "max_level", *(F.kll_sketch_get_quantile_double("sketch", F.lit(p)).alias(name) for name, p in PERCENTILES.items()))
