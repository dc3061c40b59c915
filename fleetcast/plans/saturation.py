"""Saturation and seasonality profiles of the feature table, as ``(spark, root)`` queries.

``saturation_report`` is the end-to-end job: it joins capacity by pool,
drops the CPU-only pool, and writes the per-pool profile together with the
density tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetcast.operators import diagnostics, steady_state
from fleetcast.operators.steady_state import CAPACITY_INVENTORY_SQL
from fleetcast.plans.features import FEATURE_CTES, FeaturePipeline, pipeline
from fleetcast.session import checkpoint_root
from fleetcast.sqltext import with_ctes
from fleetcast.streaming.store import new_attempt


def _inputs(spark: SparkSession, root: str):
    p = pipeline(spark, root)
    inventory = steady_state.capacity_inventory(p.tables.machines)
    return p, inventory


def capacity_inventory(spark: SparkSession, root: str) -> DataFrame:
    """GPU inventory per pool with its share of the cluster."""
    return _inputs(spark, root)[1]


def pool_saturation_panel(spark: SparkSession, root: str) -> DataFrame:
    """Feature rows with use and reservation as a percentage of pool capacity."""
    p, inventory = _inputs(spark, root)
    return diagnostics.pool_saturation_panel(p.features, inventory)


def first_week_reservation_waste(spark: SparkSession, root: str) -> DataFrame:
    """Reserved GPUs beyond the peak used over the first week."""
    return diagnostics.first_week_reservation_waste(pool_saturation_panel(spark, root))


def peak_autocorrelation(spark: SparkSession, root: str) -> DataFrame:
    """Autocorrelation of peak use over each pool's first ten days."""
    return diagnostics.peak_autocorrelation(pipeline(spark, root).features)


def queue_trend_density(spark: SparkSession, root: str) -> DataFrame:
    """Density of non-zero half-hour queue changes per pool."""
    return diagnostics.queue_trend_density(pipeline(spark, root).features)


def saturation_density(spark: SparkSession, root: str) -> DataFrame:
    """Density of positive peak use as a percentage of capacity."""
    return diagnostics.saturation_density(pool_saturation_panel(spark, root))


def saturation_box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Quartiles, whiskers and outliers of peak use as a percentage of capacity."""
    return diagnostics.saturation_box_stats(pool_saturation_panel(spark, root))


def saturation_threshold_counts(spark: SparkSession, root: str) -> DataFrame:
    """Half hours per pool below 20% and above 100% of capacity."""
    return diagnostics.saturation_threshold_counts(pool_saturation_panel(spark, root))


def saturation_profile(spark: SparkSession, root: str) -> DataFrame:
    """One saturation report row per pool."""
    p, inventory = _inputs(spark, root)
    return diagnostics.saturation_profile(_kept_panel(p, inventory), inventory)


def _kept_panel(p: FeaturePipeline, inventory: DataFrame) -> DataFrame:
    """The saturation panel, checkpointed: each part of a report reads its row per pool and half hour."""
    checkpoint_root(inventory.sparkSession)
    return diagnostics.pool_saturation_panel(p.features, inventory).checkpoint(eager=True)


def saturation_report(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """Write the profile and both density tables as Parquet under ``out``; returns their folders.

    Each run writes new attempt folders, so earlier reports are kept.
    """
    p, inventory = _inputs(spark, root)
    sat = _kept_panel(p, inventory)
    tables = {
        "saturation_profile": diagnostics.saturation_profile(sat, inventory),
        "saturation_density": diagnostics.saturation_density(sat),
        "queue_trend_density": diagnostics.queue_trend_density(p.features),
    }
    paths = {}
    for name, df in tables.items():
        paths[name] = f"{out.rstrip('/')}/{name}/{new_attempt()}"
        df.write.mode("errorifexists").parquet(paths[name])
    return paths


def pool_utilisation_series(spark: SparkSession, root: str) -> DataFrame:
    """Mean GPU use per pool and half hour of the feature table."""
    return diagnostics.utilisation_series(pipeline(spark, root).features)


def weekly_peak_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean and highest peak use per pool by local weekday and half hour of the day."""
    return diagnostics.weekly_peak_profile(pipeline(spark, root).features)


def approx_worker_util_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate p50, p90, p99 of per-worker GPU utilisation per pool."""
    return diagnostics.approx_percentiles(pipeline(spark, root).workers, "util")


def queue_wait_distribution(spark: SparkSession, root: str) -> DataFrame:
    """How long GPU tasks wait between submission and start, per pool."""
    return diagnostics.queue_wait_percentiles(pipeline(spark, root).queue)


def approx_level_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate p50, p90, p99 and exact maximum of the running GPU use level per pool."""
    return diagnostics.approx_percentiles(pipeline(spark, root).running_levels, "gpu_util", with_max=True)


SATURATION_CTES = FEATURE_CTES + [
    ("capacity_inventory", CAPACITY_INVENTORY_SQL),
    ("pool_saturation_panel", diagnostics.POOL_SATURATION_PANEL_SQL),
    ("first_week_reservation_waste", diagnostics.FIRST_WEEK_RESERVATION_WASTE_SQL),
    ("saturation_box_stats", diagnostics.SATURATION_BOX_STATS_SQL),
    ("saturation_threshold_counts", diagnostics.SATURATION_THRESHOLD_COUNTS_SQL),
    ("saturation_profile", diagnostics.SATURATION_PROFILE_SQL),
    ("peak_autocorrelation", diagnostics.PEAK_AUTOCORRELATION_SQL),
    ("queue_trend_density", diagnostics.QUEUE_TREND_DENSITY_SQL),
    ("saturation_density", diagnostics.SATURATION_DENSITY_SQL),
    ("pool_utilisation_series", diagnostics.POOL_UTILISATION_SERIES_SQL),
    ("weekly_peak_profile", diagnostics.WEEKLY_PEAK_PROFILE_SQL),
]


def _stage(name: str) -> str:
    return with_ctes(SATURATION_CTES, f"SELECT * FROM {name}")


REFERENCE_SQL = {
    "capacity_inventory": CAPACITY_INVENTORY_SQL,
    "pool_saturation_panel": _stage("pool_saturation_panel"),
    "first_week_reservation_waste": _stage("first_week_reservation_waste"),
    "peak_autocorrelation": _stage("peak_autocorrelation"),
    "queue_trend_density": _stage("queue_trend_density"),
    "saturation_density": _stage("saturation_density"),
    "saturation_box_stats": _stage("saturation_box_stats"),
    "saturation_threshold_counts": _stage("saturation_threshold_counts"),
    "saturation_profile": _stage("saturation_profile"),
    "pool_utilisation_series": _stage("pool_utilisation_series"),
    "weekly_peak_profile": _stage("weekly_peak_profile"),
}
