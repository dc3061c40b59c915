"""Cluster capacity, cluster-wide load and the steady-state window.

The trace starts with a warm-up, while the cluster fills, and ends with jobs
whose 24-hour target runs past the trace. The feature table keeps bins from
the first half hour whose cluster-wide mean use exceeds a fraction of the
physical capacity, up to three days before the last labelled bin.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcast.functions.columns import ordered_sum, pool_or_default

log = logging.getLogger(__name__)

WARMUP_FRACTION = 0.075
WARMDOWN_SECONDS = 3 * 86400


def cluster_capacity(machines: DataFrame) -> DataFrame:
    """One row: total GPU capacity over all machine rows (repeats count) and the row count."""
    return machines.agg(
        F.coalesce(F.sum("cap_gpu"), F.lit(0.0)).alias("total_capacity"),
        F.count(F.lit(1)).alias("machines"),
    )


def labelled_rows(lead_lag: DataFrame) -> DataFrame:
    """Panel rows with both a 24-hour-ahead target and a 24-hour lag."""
    return lead_lag.where(F.col("target_util_max_24h").isNotNull() & F.col("lag_util_max_24h").isNotNull())


def cluster_load_series(labelled: DataFrame) -> DataFrame:
    """Per labelled bin: ``load`` = sum of pools' mean use (GPUs), ``pools`` = pools present."""
    return labelled.groupBy("bin_start").agg(
        # Pools are few; summing them in sorted order makes the total
        # independent of how rows were partitioned.
        ordered_sum("util_mean").alias("load"),
        F.count(F.lit(1)).cast("int").alias("pools"),
    )


def steady_state_bounds(
    capacity: DataFrame,
    load: DataFrame,
    fraction: float = WARMUP_FRACTION,
    warmdown_seconds: int = WARMDOWN_SECONDS,
) -> DataFrame:
    """One row: capacity, threshold, first_steady, last_bin, cutoff, warmup_reached.

    ``first_steady`` is the earliest bin whose load is strictly above
    ``fraction x capacity`` (later dips do not matter); ``cutoff`` is
    ``warmdown_seconds`` before the latest labelled bin from there on.
    """
    cap = capacity.select("total_capacity").scalar()
    threshold = F.lit(fraction) * cap
    first = load.agg(F.min(F.when(F.col("load") > threshold, F.col("bin_start"))).alias("f")).scalar()
    bounds = load.agg(
        F.max(F.when(first.isNull() | (F.col("bin_start") >= first), F.col("bin_start"))).alias("last_bin")
    )
    return bounds.select(
        cap.alias("capacity"),
        threshold.alias("threshold"),
        first.cast("bigint").alias("first_steady"),
        F.col("last_bin").cast("bigint").alias("last_bin"),
        (F.col("last_bin") - F.lit(warmdown_seconds)).cast("bigint").alias("cutoff"),
        first.isNotNull().alias("warmup_reached"),
    )


def capacity_inventory(machines: DataFrame) -> DataFrame:
    """GPU inventory per pool (NULL pool as MISC), share of the cluster, largest first."""
    per_pool = machines.groupBy(pool_or_default("gpu_type").alias("gpu_type")).agg(
        F.count(F.lit(1)).alias("machines"),
        F.coalesce(F.sum("cap_gpu"), F.lit(0.0)).alias("total_capacity"),
    )
    # One row per pool: the window over all pools is bounded by the pool count.
    everything = per_pool.select(
        "*",
        F.sum("total_capacity").over(_all_rows()).alias("_sum"),
        F.row_number().over(_all_rows().orderBy(F.desc("total_capacity"), "gpu_type")).alias("rank"),
    )
    return everything.select(
        "gpu_type",
        "machines",
        "total_capacity",
        (F.lit(100.0) * F.col("total_capacity") / F.nullif(F.col("_sum"), F.lit(0.0))).alias("weight_pct"),
        F.col("rank").cast("int").alias("rank"),
    )


def _all_rows():
    return Window.partitionBy()


def report_bounds(bounds_row, rows: int) -> None:
    """Log the capacity, the first steady time and the row count; warn without warm-up."""
    log.info("total GPU capacity: %s", bounds_row["capacity"])
    if bounds_row["warmup_reached"]:
        log.info("steady state from epoch second %s", bounds_row["first_steady"])
    else:
        log.warning("cluster load never exceeded the warm-up threshold of %s GPUs", bounds_row["threshold"])
    log.info("feature rows: %d", rows)


# Reference statements (DuckDB dialect).

CLUSTER_CAPACITY_SQL = """
SELECT coalesce(sum(CASE WHEN isnan(cap_gpu) THEN NULL ELSE cap_gpu END), 0.0) AS total_capacity,
       CAST(count(*) AS BIGINT) AS machines
FROM machine_specs
"""

LABELLED_SQL = """
SELECT p.*, l.target_util_max_24h, l.lag_util_max_24h
FROM pool_dense_panel p JOIN peak_lead_lag l ON p.gpu_type = l.gpu_type AND p.bin_start = l.bin_start
WHERE l.target_util_max_24h IS NOT NULL AND l.lag_util_max_24h IS NOT NULL
"""

CLUSTER_LOAD_SERIES_SQL = """
SELECT bin_start, list_reduce(list_sort(list(util_mean)), lambda a, b: a + b) AS load,
       CAST(count(*) AS INTEGER) AS pools
FROM labelled GROUP BY bin_start
"""

STEADY_STATE_BOUNDS_SQL = """
SELECT c.total_capacity AS capacity, 0.075 * c.total_capacity AS threshold,
       f.first_steady,
       (SELECT max(bin_start) FROM cluster_load_series
         WHERE f.first_steady IS NULL OR bin_start >= f.first_steady) AS last_bin,
       (SELECT max(bin_start) FROM cluster_load_series
         WHERE f.first_steady IS NULL OR bin_start >= f.first_steady) - 259200 AS cutoff,
       f.first_steady IS NOT NULL AS warmup_reached
FROM cluster_capacity c,
     (SELECT CAST(min(bin_start) FILTER (WHERE load > 0.075 * (SELECT total_capacity FROM cluster_capacity))
             AS BIGINT) AS first_steady FROM cluster_load_series) f
"""

CAPACITY_INVENTORY_SQL = """
SELECT gpu_type, machines, total_capacity,
       100.0 * total_capacity / nullif(sum(total_capacity) OVER (), 0.0) AS weight_pct,
       CAST(row_number() OVER (ORDER BY total_capacity DESC, gpu_type) AS INTEGER) AS rank
FROM (SELECT coalesce(gpu_type, 'MISC') AS gpu_type, CAST(count(*) AS BIGINT) AS machines,
             coalesce(sum(CASE WHEN isnan(cap_gpu) THEN NULL ELSE cap_gpu END), 0.0) AS total_capacity
      FROM machine_specs GROUP BY 1) p
"""

STEADY_CTES = [
    ("cluster_capacity", CLUSTER_CAPACITY_SQL),
    ("labelled", LABELLED_SQL),
    ("cluster_load_series", CLUSTER_LOAD_SERIES_SQL),
    ("steady_state_bounds", STEADY_STATE_BOUNDS_SQL),
]
