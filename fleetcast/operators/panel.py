"""Dense half-hour panels per pool, time shifts and calendar columns.

All windows here are keyed by pool and run over half-hour bins, so a
window partition holds one row per half hour of the trace's span, however
many events the pool has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcast.functions.calendar import CLUSTER_TZ, day_of_week, hour_cos, hour_sin
from fleetcast.operators.levels import BIN_SECONDS

PANEL_MEASURES = ("util_mean", "util_max", "plan_mean", "queue_mean")
DAY_SECONDS = 86400


def _by_bin():
    return Window.partitionBy("gpu_type").orderBy("bin_start")


def densify(stats: DataFrame, step: int = BIN_SECONDS) -> DataFrame:
    """Every bin between each pool's own first and last bin; empty bins have NULL measures."""
    nxt = F.lead("bin_start").over(_by_bin())
    last_covered = F.coalesce(nxt - F.lit(step), F.col("bin_start"))
    spread = stats.select(
        "*", F.explode(F.sequence("bin_start", last_covered, F.lit(step).cast("bigint"))).alias("_bin")
    )
    present = F.col("_bin") == F.col("bin_start")
    return spread.select(
        "gpu_type",
        F.col("_bin").alias("bin_start"),
        *(F.when(present, F.col(c)).alias(c) for c in stats.columns if c not in ("gpu_type", "bin_start")),
    )


def pool_dense_panel(stats: DataFrame, step: int = BIN_SECONDS) -> DataFrame:
    """Gap-free panel: forward fill within the pool, zeros before the first value, queue trend.

    Each column takes the nearest earlier non-null value of the same pool;
    ``queue_trend`` is the change of ``queue_mean`` from the previous bin
    (0 in a pool's first bin).

    The fill runs over the sparse bins that hold events; each filled row is
    then repeated over the empty bins up to the pool's next event bin, which
    is what a forward fill of the dense grid would put there. This needs no
    grid join, and the dense rows keep the pool partitioning for the
    lead/lag window that follows.
    """
    upto = _by_bin().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = stats.select(
        "gpu_type",
        "bin_start",
        *(F.coalesce(F.last(c, ignorenulls=True).over(upto), F.lit(0.0)).alias(c) for c in PANEL_MEASURES),
    )
    with_trend = filled.select(
        "*",
        F.coalesce(F.col("queue_mean") - F.lag("queue_mean").over(_by_bin()), F.lit(0.0)).alias("queue_trend"),
        F.coalesce(F.lead("bin_start").over(_by_bin()) - F.lit(step), F.col("bin_start")).alias("_last"),
    )
    spread = with_trend.select(
        "*", F.explode(F.sequence("bin_start", "_last", F.lit(step).cast("bigint"))).alias("_bin")
    )
    # Empty bins repeat the previous values, so their queue trend is 0.
    return spread.select(
        "gpu_type",
        F.col("_bin").alias("bin_start"),
        *PANEL_MEASURES,
        F.when(F.col("_bin") == F.col("bin_start"), F.col("queue_trend")).otherwise(F.lit(0.0)).alias("queue_trend"),
    )


def peak_lead_lag(panel: DataFrame, horizon: int = DAY_SECONDS, step: int = BIN_SECONDS) -> DataFrame:
    """``util_max`` exactly ``horizon`` seconds later (target) and earlier (lag).

    The panel is dense with a fixed step, so the row at ``t + horizon`` is
    ``horizon / step`` rows ahead; NULL where that row does not exist.
    """
    if horizon % step:
        raise ValueError("horizon must be a whole number of steps")
    n = horizon // step
    w = _by_bin()
    return panel.select(
        "*",
        F.lead("util_max", n).over(w).alias("target_util_max_24h"),
        F.lag("util_max", n).over(w).alias("lag_util_max_24h"),
    )


def calendar_features(panel: DataFrame, tz: str = CLUSTER_TZ) -> DataFrame:
    """Local time-of-day cycle and weekday of each bin, independent of the session zone."""
    return panel.select(
        "gpu_type",
        "bin_start",
        hour_sin("bin_start", tz).alias("hour_sin"),
        hour_cos("bin_start", tz).alias("hour_cos"),
        day_of_week("bin_start", tz).alias("day_of_week"),
    )


# Reference statements (DuckDB dialect).

POOL_DENSE_PANEL_SQL = """
SELECT gpu_type, bin_start, util_mean, util_max, plan_mean, queue_mean,
       coalesce(queue_mean - lag(queue_mean) OVER (PARTITION BY gpu_type ORDER BY bin_start), 0.0) AS queue_trend
FROM (
  SELECT g.gpu_type, g.bin_start,
         coalesce(last_value(s.util_mean IGNORE NULLS) OVER w, 0.0) AS util_mean,
         coalesce(last_value(s.util_max IGNORE NULLS) OVER w, 0.0) AS util_max,
         coalesce(last_value(s.plan_mean IGNORE NULLS) OVER w, 0.0) AS plan_mean,
         coalesce(last_value(s.queue_mean IGNORE NULLS) OVER w, 0.0) AS queue_mean
  FROM (
    SELECT gpu_type, CAST(unnest(range(min(bin_start), max(bin_start) + 1, 1800)) AS BIGINT) AS bin_start
    FROM pool_bin_stats GROUP BY gpu_type
  ) g LEFT JOIN pool_bin_stats s ON g.gpu_type = s.gpu_type AND g.bin_start = s.bin_start
  WINDOW w AS (PARTITION BY g.gpu_type ORDER BY g.bin_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
) f
"""

PEAK_LEAD_LAG_SQL = """
SELECT p.gpu_type, p.bin_start, p.util_max,
       t.util_max AS target_util_max_24h, l.util_max AS lag_util_max_24h
FROM pool_dense_panel p
LEFT JOIN pool_dense_panel t ON t.gpu_type = p.gpu_type AND t.bin_start = p.bin_start + 86400
LEFT JOIN pool_dense_panel l ON l.gpu_type = p.gpu_type AND l.bin_start = p.bin_start - 86400
"""

CALENDAR_FEATURES_SQL = """
SELECT gpu_type, bin_start,
       sin(2 * pi() * (hour(lt) + minute(lt) / 60.0) / 24.0) AS hour_sin,
       cos(2 * pi() * (hour(lt) + minute(lt) / 60.0) / 24.0) AS hour_cos,
       CAST((isodow(lt) - 1) AS INTEGER) AS day_of_week
FROM (SELECT gpu_type, bin_start, TIMESTAMP '1970-01-01 08:00:00' + to_seconds(bin_start) AS lt
      FROM pool_dense_panel) c
"""

PANEL_CTES = [
    ("pool_dense_panel", POOL_DENSE_PANEL_SQL),
    ("peak_lead_lag", PEAK_LEAD_LAG_SQL),
    ("calendar_features", CALENDAR_FEATURES_SQL),
]
