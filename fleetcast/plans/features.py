"""The feature build: raw trace tables to the steady-state half-hour feature table.

``FeaturePipeline`` holds the stages of one build as lazy DataFrames; each
stage is also exposed as a query function taking ``(spark, root)``, where
``root`` is the folder holding the landed trace tables.

Stage order (each reads the previous):
task submits -> GPU worker and queue intervals -> capacity events ->
half-hour pool statistics -> dense panel -> 24-hour lead and lag ->
labelled rows -> cluster load and steady-state bounds -> feature table.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.functions.calendar import CLUSTER_TZ, day_of_week, hour_cos, hour_sin
from fleetcast.operators import intervals, levels, panel, steady_state
from fleetcast.operators.feature_checks import FEATURE_KEYS_SQL, FEATURE_TABLE_CHECKS_SQL
from fleetcast.operators.feature_checks import feature_table_checks as check_features
from fleetcast.session import checkpoint_root, scratch_path
from fleetcast.sources import feature_files
from fleetcast.sources.trace_tables import TraceTables, read_trace
from fleetcast.sqltext import with_ctes

FEATURE_COLUMNS = [
    "datetime", "gpu_type", "util_mean", "util_max", "plan_mean", "queue_trend",
    "target_util_max_24h", "lag_util_max_24h", "hour_sin", "hour_cos", "day_of_week",
]


class FeaturePipeline:
    """Lazy stages of one feature build over a set of trace tables."""

    def __init__(self, tables: TraceTables, tz: str = CLUSTER_TZ, materialize: bool = True,
                 bin_stats: DataFrame | None = None):
        self.tables = tables
        self.tz = tz
        # Half-hour statistics kept elsewhere (by an incremental job) can be
        # supplied instead of being computed from the events.
        self._given_bin_stats = bin_stats
        # When set, the labelled panel is checkpointed to the shared checkpoint
        # folder so the bounds and the final rows read it instead of
        # recomputing the event scan twice.
        self.materialize = materialize

    @cached_property
    def task_submits(self) -> DataFrame:
        return intervals.task_submit_times(self.tables.tasks, self.tables.jobs)

    @cached_property
    def workers(self) -> DataFrame:
        t = self.tables
        return intervals.gpu_worker_intervals(t.instances, t.sensors, self.task_submits)

    @cached_property
    def queue(self) -> DataFrame:
        return intervals.queue_intervals(self.task_submits)

    @cached_property
    def events(self) -> DataFrame:
        return intervals.capacity_event_log(self.workers, self.queue)

    @cached_property
    def running_levels(self) -> DataFrame:
        groups = levels.tie_groups(self.events)
        if self.materialize:
            # Counted once, not once for each of its two uses.
            checkpoint_root(groups.sparkSession)
            groups = groups.checkpoint(eager=True)
        return levels.levels_of_groups(groups)

    @cached_property
    def bin_stats(self) -> DataFrame:
        if self._given_bin_stats is not None:
            return self._given_bin_stats
        return levels.pool_bin_stats(self.events)

    @cached_property
    def dense_panel(self) -> DataFrame:
        return panel.pool_dense_panel(self.bin_stats)

    @cached_property
    def lead_lag(self) -> DataFrame:
        return panel.peak_lead_lag(self.dense_panel)

    @cached_property
    def calendar(self) -> DataFrame:
        return panel.calendar_features(self.dense_panel, self.tz)

    @cached_property
    def labelled(self) -> DataFrame:
        rows = steady_state.labelled_rows(self.lead_lag)
        if self.materialize:
            checkpoint_root(rows.sparkSession)
            rows = rows.checkpoint(eager=True)
        return rows

    @cached_property
    def capacity(self) -> DataFrame:
        return steady_state.cluster_capacity(self.tables.machines)

    @cached_property
    def load(self) -> DataFrame:
        return steady_state.cluster_load_series(self.labelled)

    @cached_property
    def bounds(self) -> DataFrame:
        return steady_state.steady_state_bounds(self.capacity, self.load)

    @cached_property
    def features(self) -> DataFrame:
        first = self.bounds.select("first_steady").scalar()
        cutoff = self.bounds.select("cutoff").scalar()
        b = F.col("bin_start")
        rows = self.labelled.where((first.isNull() | (b >= first)) & (b <= cutoff))
        return rows.select(
            F.timestamp_seconds("bin_start").alias("datetime"),
            "gpu_type",
            "util_mean",
            "util_max",
            "plan_mean",
            "queue_trend",
            "target_util_max_24h",
            "lag_util_max_24h",
            hour_sin("bin_start", self.tz).alias("hour_sin"),
            hour_cos("bin_start", self.tz).alias("hour_cos"),
            day_of_week("bin_start", self.tz).alias("day_of_week"),
        )


def pipeline(spark: SparkSession, root: str, materialize: bool = True) -> FeaturePipeline:
    return FeaturePipeline(read_trace(spark, root), materialize=materialize)


# Query functions: each takes (spark, root) and returns one stage.

def task_submit_times(spark: SparkSession, root: str) -> DataFrame:
    """Every task with its job's submit time."""
    return pipeline(spark, root).task_submits


def gpu_worker_intervals(spark: SparkSession, root: str) -> DataFrame:
    """GPU worker runs with pool, utilisation and reservation."""
    return pipeline(spark, root).workers


def queue_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Queue wait interval and GPU demand of each GPU task."""
    return pipeline(spark, root).queue


def capacity_event_log(spark: SparkSession, root: str) -> DataFrame:
    """Signed usage, reservation and queue change events per pool."""
    return pipeline(spark, root).events


def pool_running_levels(spark: SparkSession, root: str) -> DataFrame:
    """GPUs used, reserved and queued after each event, per pool."""
    return pipeline(spark, root).running_levels


def pool_bin_stats(spark: SparkSession, root: str) -> DataFrame:
    """Peak and mean use, mean reservation and queue per pool and half hour."""
    return pipeline(spark, root).bin_stats


def pool_dense_panel(spark: SparkSession, root: str) -> DataFrame:
    """Gap-free half-hour panel per pool with queue trend."""
    return pipeline(spark, root).dense_panel


def peak_lead_lag(spark: SparkSession, root: str) -> DataFrame:
    """Peak use 24 hours ahead (target) and 24 hours back (lag)."""
    return pipeline(spark, root).lead_lag.select(
        "gpu_type", "bin_start", "util_max", "target_util_max_24h", "lag_util_max_24h"
    )


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    """Local time-of-day cycle and weekday per pool half hour."""
    return pipeline(spark, root).calendar


def cluster_capacity(spark: SparkSession, root: str) -> DataFrame:
    """Total physical GPU capacity and machine row count."""
    return pipeline(spark, root).capacity


def cluster_load_series(spark: SparkSession, root: str) -> DataFrame:
    """Cluster-wide mean GPU use per labelled half hour."""
    return pipeline(spark, root).load


def steady_state_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Warm-up start, last labelled bin and warm-down cutoff."""
    return pipeline(spark, root).bounds


def feature_table_build(spark: SparkSession, root: str) -> DataFrame:
    """The steady-state half-hour feature table."""
    return pipeline(spark, root).features


def feature_table_checks(spark: SparkSession, root: str) -> DataFrame:
    """Violations per law of the feature table (0 for a correct build)."""
    return check_features(pipeline(spark, root).features)


def write_feature_table(features: DataFrame, out: str) -> dict[str, str]:
    """Write both forms under ``out`` (``csv`` and ``parquet``), replacing earlier output."""
    paths = {"csv": f"{out.rstrip('/')}/csv", "parquet": f"{out.rstrip('/')}/parquet"}
    feature_files.write_features_csv(features, paths["csv"])
    feature_files.write_features_parquet(features, paths["parquet"])
    return paths


def feature_table_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """The feature table written as CSV and Parquet under the checkpoint root and read back from CSV."""
    paths = write_feature_table(pipeline(spark, root).features, scratch_path(spark, "features"))
    return feature_files.read_features_csv(spark, paths["csv"])


def build_feature_table(spark: SparkSession, root: str, out: str) -> dict:
    """The feature build as a job: write both forms under ``out`` and report what was built.

    Logs the capacity, the first steady time and the row count, and warns
    when the load never reaches the warm-up threshold.
    """
    p = pipeline(spark, root)
    paths = write_feature_table(p.features, out)
    bounds = p.bounds.collect()[0]
    rows = feature_files.read_features_parquet(spark, paths["parquet"]).count()
    steady_state.report_bounds(bounds, rows)
    return {"paths": paths, "bounds": bounds.asDict(), "rows": rows}


# Reference statements (DuckDB dialect), composed from the stage CTEs.

_CTES = intervals.EVENT_CTES + levels.LEVEL_CTES + panel.PANEL_CTES + steady_state.STEADY_CTES

FEATURE_TABLE_SQL = """
SELECT to_timestamp(l.bin_start) AS datetime, l.gpu_type, l.util_mean, l.util_max, l.plan_mean, l.queue_trend,
       l.target_util_max_24h, l.lag_util_max_24h, c.hour_sin, c.hour_cos, c.day_of_week
FROM labelled l
JOIN calendar_features c ON c.gpu_type = l.gpu_type AND c.bin_start = l.bin_start
CROSS JOIN steady_state_bounds b
WHERE (b.first_steady IS NULL OR l.bin_start >= b.first_steady) AND l.bin_start <= b.cutoff
"""

FEATURE_CTES = _CTES + [("feature_table", FEATURE_TABLE_SQL)]


def stage_sql(stage: str, columns: str = "*") -> str:
    """Reference statement returning one named stage of the build."""
    return with_ctes(FEATURE_CTES, f"SELECT {columns} FROM {stage}")


REFERENCE_SQL = {
    "task_submit_times": stage_sql("task_submit_times"),
    "gpu_worker_intervals": stage_sql("gpu_worker_intervals"),
    "queue_intervals": stage_sql("queue_intervals"),
    "capacity_event_log": stage_sql("capacity_event_log"),
    "pool_running_levels": with_ctes(
        intervals.EVENT_CTES + [("pool_running_levels", levels.POOL_RUNNING_LEVELS_SQL)],
        "SELECT * FROM pool_running_levels",
    ),
    "pool_bin_stats": stage_sql("pool_bin_stats"),
    "pool_dense_panel": stage_sql("pool_dense_panel"),
    "peak_lead_lag": stage_sql("peak_lead_lag"),
    "calendar_features": stage_sql("calendar_features"),
    "cluster_capacity": stage_sql("cluster_capacity"),
    "cluster_load_series": stage_sql("cluster_load_series"),
    "steady_state_bounds": stage_sql("steady_state_bounds"),
    "feature_table_build": stage_sql("feature_table"),
    "feature_table_roundtrip": stage_sql("feature_table"),
    "feature_table_checks": with_ctes(FEATURE_CTES + [("feature_keys", FEATURE_KEYS_SQL)], FEATURE_TABLE_CHECKS_SQL),
}
