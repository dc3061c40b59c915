"""Saturation, waste, seasonality and distribution profiles of the feature table.

Every diagnostic returns the table behind a chart rather than the chart.
Inputs are per-pool half-hour rows, so groups are bounded by the trace's
time span; the per-pool statistics joined back (quartiles, bandwidths,
grids) hold one row per pool, or 200 per pool for density grids.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcast.functions.columns import local_wall_clock, ordered_sum

DAY = 86400
GRID_POINTS = 200


def pool_saturation_panel(features: DataFrame, inventory: DataFrame, exclude_pool: str = "CPU") -> DataFrame:
    """Mean use, peak use and reservation as a percentage of the pool's capacity.

    NULL where the pool has no machines or zero capacity.
    """
    # One row per pool: bounded by the number of GPU types.
    caps = F.broadcast(inventory.select("gpu_type", "total_capacity"))
    rows = features.where(~F.col("gpu_type").eqNullSafe(F.lit(exclude_pool))).join(caps, "gpu_type", "left")
    cap = F.nullif(F.col("total_capacity"), F.lit(0.0))

    def pct(c: str):
        return F.lit(100.0) * F.col(c) / cap

    return rows.select(
        "gpu_type", "datetime", "util_mean", "util_max", "plan_mean", "total_capacity",
        pct("util_mean").alias("util_mean_pct"),
        pct("util_max").alias("util_max_pct"),
        pct("plan_mean").alias("plan_mean_pct"),
    )


def first_week_reservation_waste(saturation: DataFrame, days: int = 7) -> DataFrame:
    """Reserved GPUs beyond the peak used, over ``[m, m + days]`` with one global ``m``."""
    # Absolute seconds: a "day" here is 86400 s whatever the session zone's calendar.
    t = F.unix_micros(F.col("datetime"))
    m = saturation.agg(F.min(t)).scalar()
    window = saturation.where((t >= m) & (t <= m + F.lit(days * DAY * 1_000_000)))
    plan, peak = F.col("plan_mean"), F.col("util_max")
    plan_pct, peak_pct = F.col("plan_mean_pct"), F.col("util_max_pct")
    return window.select(
        "gpu_type", "datetime", "plan_mean", "util_max",
        F.greatest(F.lit(0.0), plan - peak).alias("waste_gpus"),
        F.when(plan_pct.isNotNull() & peak_pct.isNotNull(), F.greatest(F.lit(0.0), plan_pct - peak_pct))
        .alias("waste_pct"),
        (plan > peak).alias("wasting"),
    )


def peak_autocorrelation(features: DataFrame, column: str = "util_max", max_rows: int = 480) -> DataFrame:
    """Autocorrelation by lag of each pool's first ``max_rows`` values, with significance bands.

    ``r(h) = sum_{t<=n-h} (x_t - m)(x_{t+h} - m) / sum_t (x_t - m)^2`` with one
    overall mean. The series per pool is capped by the definition (the
    first ten days), so it is gathered into one bounded array and the lags
    are computed with built-in array functions.
    """
    rn = F.row_number().over(Window.partitionBy("gpu_type").orderBy("datetime"))
    head = features.select("gpu_type", "datetime", F.col(column).alias("x"), rn.alias("rn")).where(
        F.col("rn") <= max_rows
    )
    # Mean and denominator are grouped aggregates, so the lag sums below
    # read them as plain values.
    m = F.avg("x").over(Window.partitionBy("gpu_type"))
    series = head.select("*", m.alias("m")).groupBy("gpu_type", "m").agg(
        F.array_sort(F.collect_list(F.struct("rn", "x"))).alias("pts"),
        F.count(F.lit(1)).alias("n"),
        # The mean of equal values can miss them by a rounding error.
        F.when(F.min("x") == F.max("x"), F.lit(0.0)).otherwise(
            F.sum((F.col("x") - F.col("m")) * (F.col("x") - F.col("m")))
        ).alias("denom"),
    ).select("gpu_type", "m", "n", "denom", F.col("pts.x").alias("xs"))
    lags = series.select(
        "gpu_type", "n", "denom",
        F.expr(
            "transform(sequence(1, n), h -> named_struct('lag', h, 'num', "
            "IF(h < n, aggregate(sequence(0, n - h - 1), 0D, "
            "(acc, t) -> acc + (xs[t] - m) * (xs[t + h] - m)), 0D)))"
        ).alias("lags"),
    ).select("gpu_type", "n", "denom", F.inline("lags"))
    root_n = F.sqrt(F.col("n").cast("double"))
    return lags.select(
        "gpu_type",
        F.col("lag").cast("int").alias("lag"),
        F.col("n").cast("int").alias("n"),
        F.when(F.col("denom") != 0, F.col("num") / F.col("denom")).alias("autocorr"),
        (F.lit(1.959964) / root_n).alias("band95"),
        (F.lit(2.575829) / root_n).alias("band99"),
    )


def gaussian_density(values: DataFrame, clip: tuple[float, float] | None = None,
                     points: int = GRID_POINTS) -> DataFrame:
    """Gaussian kernel density per pool on a grid of ``points`` points.

    ``values`` has columns gpu_type, v. Bandwidth ``h = s n^(-1/5)`` with the
    sample deviation ``s``; the grid spans ``[min - 3h, max + 3h]``, narrowed
    to ``clip`` when given (data is not cut and the density not rescaled).
    Pools with fewer than two values or ``s = 0`` give no rows.
    """
    stats = values.groupBy("gpu_type").agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("s"),
        F.min("v").alias("lo_v"), F.max("v").alias("hi_v"),
    ).where((F.col("n") >= 2) & (F.col("s") > 0))
    h = F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2))
    stats = stats.select("gpu_type", "n", h.alias("h"), "lo_v", "hi_v")
    lo = F.col("lo_v") - F.lit(3.0) * F.col("h")
    hi = F.col("hi_v") + F.lit(3.0) * F.col("h")
    if clip is not None:
        lo, hi = F.greatest(lo, F.lit(float(clip[0]))), F.least(hi, F.lit(float(clip[1])))
    grid = stats.select("gpu_type", "n", "h", lo.alias("lo"), hi.alias("hi")).select(
        "gpu_type", "n", "h", "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point")
    ).select(
        "gpu_type", "n", "h", "point",
        F.when(F.col("point") == points - 1, F.col("hi"))
        .otherwise(F.col("lo") + F.col("point") * ((F.col("hi") - F.col("lo")) / F.lit(float(points - 1))))
        .alias("x"),
    )
    # The grid holds `points` rows per pool, whatever the data size.
    kernel = F.exp(-F.pow((F.col("x") - F.col("v")) / F.col("h"), 2) / F.lit(2.0))
    joined = values.join(F.broadcast(grid), "gpu_type")
    norm = F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi))
    return joined.groupBy("gpu_type", "point", "x", "n", "h").agg(F.sum(kernel).alias("k")).select(
        "gpu_type", F.col("point").cast("int").alias("point"), "x", (F.col("k") / norm).alias("density")
    )


def queue_trend_density(features: DataFrame) -> DataFrame:
    """Density of each pool's non-zero half-hour queue changes."""
    values = features.where(F.col("queue_trend") != 0).select("gpu_type", F.col("queue_trend").alias("v"))
    return gaussian_density(values)


def saturation_density(saturation: DataFrame) -> DataFrame:
    """Density of positive peak use as a percentage of capacity, on the 0-100 range."""
    values = saturation.where(F.col("util_max_pct") > 0).select("gpu_type", F.col("util_max_pct").alias("v"))
    return gaussian_density(values, clip=(0.0, 100.0))


def box_stats(values: DataFrame) -> DataFrame:
    """Quartiles (linear interpolation at p(n-1)), 1.5 IQR whiskers and outlier count per pool."""
    quart = values.groupBy("gpu_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile("v", [0.25, 0.5, 0.75]).alias("q"),
    ).select("gpu_type", "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    fences = quart.select("*", (F.col("q1") - 1.5 * iqr).alias("lo_f"), (F.col("q3") + 1.5 * iqr).alias("hi_f"))
    # One row per pool.
    joined = values.join(F.broadcast(fences), "gpu_type")
    v = F.col("v")
    return joined.groupBy("gpu_type", "n", "q1", "median", "q3").agg(
        F.min(F.when(v >= F.col("lo_f"), v)).alias("whisker_low"),
        F.max(F.when(v <= F.col("hi_f"), v)).alias("whisker_high"),
        F.count(F.when((v < F.col("lo_f")) | (v > F.col("hi_f")), 1)).alias("outliers"),
    ).select("gpu_type", F.col("n").cast("bigint"), "q1", "median", "q3", "whisker_low", "whisker_high",
             F.col("outliers").cast("bigint"))


def saturation_box_stats(saturation: DataFrame) -> DataFrame:
    """Box statistics of non-null peak use as a percentage of capacity."""
    values = saturation.where(F.col("util_max_pct").isNotNull()).select(
        "gpu_type", F.col("util_max_pct").alias("v")
    )
    return box_stats(values)


def saturation_threshold_counts(saturation: DataFrame, low: float = 20.0, high: float = 100.0) -> DataFrame:
    """Half hours per pool with a percentage, and those strictly below ``low`` or above ``high``."""
    p = F.col("util_max_pct")
    return saturation.groupBy("gpu_type").agg(
        F.count(p).alias("bins"),
        F.count(F.when(p < low, 1)).alias("below_20"),
        F.count(F.when(p > high, 1)).alias("above_100"),
    )


def saturation_profile(saturation: DataFrame, inventory: DataFrame) -> DataFrame:
    """One row per pool: capacity, box statistics, threshold counts and first-week waste."""
    pools = saturation.select("gpu_type").distinct()
    caps = inventory.select("gpu_type", "total_capacity")
    week = first_week_reservation_waste(saturation).groupBy("gpu_type").agg(
        F.count(F.lit(1)).alias("week_bins"),
        F.count(F.when(F.col("wasting"), 1)).alias("week_wasting_bins"),
        ordered_sum("waste_gpus").alias("week_waste_gpus"),
    )
    out = (
        pools.join(F.broadcast(caps), "gpu_type", "left")
        .join(saturation_box_stats(saturation), "gpu_type", "left")
        .join(saturation_threshold_counts(saturation), "gpu_type", "left")
        .join(week, "gpu_type", "left")
    )
    return out.select(
        "gpu_type", "total_capacity", "n", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers",
        "bins", "below_20", "above_100",
        F.coalesce("week_bins", F.lit(0)).cast("bigint").alias("week_bins"),
        F.coalesce("week_wasting_bins", F.lit(0)).cast("bigint").alias("week_wasting_bins"),
        F.coalesce("week_waste_gpus", F.lit(0.0)).alias("week_waste_gpus"),
    )


def utilisation_series(features: DataFrame) -> DataFrame:
    """Mean GPU use per pool and half hour, the series behind the use-over-time view."""
    return features.groupBy("gpu_type", "datetime").agg(F.avg("util_mean").alias("util_mean"))


def weekly_peak_profile(features: DataFrame, tz: str = "Asia/Shanghai") -> DataFrame:
    """Per pool, local weekday and half hour of the day: half hours seen, mean and highest peak use."""
    local = local_wall_clock(F.unix_seconds("datetime"), tz)
    slot = (F.hour(local) * 2 + F.floor(F.minute(local) / 30)).cast("int")
    return features.groupBy("gpu_type", F.weekday(local).cast("int").alias("day_of_week"),
                            slot.alias("half_hour")).agg(
        F.count(F.lit(1)).alias("bins"),
        (ordered_sum("util_max") / F.count("util_max")).alias("mean_peak"),
        F.max("util_max").alias("max_peak"),
    )


def approx_percentiles(values: DataFrame, column: str, accuracy: int = 10000,
                       with_max: bool = False) -> DataFrame:
    """Per pool: exact count (and maximum), and p50, p90, p99 within a rank error of n / accuracy."""
    c = F.col(column)
    aggs = [F.count(F.lit(1)).alias("n")]
    if with_max:
        aggs.append(F.max(c).alias("max_level"))
    aggs.append(F.percentile_approx(c, [0.5, 0.9, 0.99], accuracy).alias("p"))
    out = values.where(c.isNotNull()).groupBy("gpu_type").agg(*aggs)
    return out.select(
        "gpu_type", F.col("n").cast("bigint"), *(["max_level"] if with_max else []),
        F.col("p")[0].alias("p50"), F.col("p")[1].alias("p90"), F.col("p")[2].alias("p99"),
    )


# Reference statements (DuckDB dialect) over the feature-table stages.

POOL_SATURATION_PANEL_SQL = """
SELECT f.gpu_type, f.datetime, f.util_mean, f.util_max, f.plan_mean, c.total_capacity,
       100.0 * f.util_mean / nullif(c.total_capacity, 0.0) AS util_mean_pct,
       100.0 * f.util_max / nullif(c.total_capacity, 0.0) AS util_max_pct,
       100.0 * f.plan_mean / nullif(c.total_capacity, 0.0) AS plan_mean_pct
FROM feature_table f LEFT JOIN capacity_inventory c ON c.gpu_type = f.gpu_type
WHERE f.gpu_type IS DISTINCT FROM 'CPU'
"""

FIRST_WEEK_RESERVATION_WASTE_SQL = """
SELECT gpu_type, datetime, plan_mean, util_max, greatest(0.0, plan_mean - util_max) AS waste_gpus,
       CASE WHEN plan_mean_pct IS NOT NULL AND util_max_pct IS NOT NULL
            THEN greatest(0.0, plan_mean_pct - util_max_pct) END AS waste_pct,
       plan_mean > util_max AS wasting
FROM pool_saturation_panel
WHERE datetime >= (SELECT min(datetime) FROM pool_saturation_panel)
  AND datetime <= (SELECT min(datetime) FROM pool_saturation_panel) + INTERVAL 7 DAY
"""

PEAK_AUTOCORRELATION_SQL = """
WITH x AS (
  SELECT gpu_type, util_max AS x, row_number() OVER (PARTITION BY gpu_type ORDER BY datetime) AS t
  FROM feature_table QUALIFY t <= 480
), s AS (
  SELECT gpu_type, count(*) AS n, avg(x) AS m FROM x GROUP BY gpu_type
), d AS (
  SELECT x.gpu_type, sum((x.x - s.m) * (x.x - s.m)) AS denom FROM x JOIN s USING (gpu_type) GROUP BY x.gpu_type
), lags AS (
  SELECT gpu_type, CAST(unnest(range(1, n + 1)) AS BIGINT) AS lag FROM s
), num AS (
  SELECT a.gpu_type, b.t - a.t AS lag, sum((a.x - s.m) * (b.x - s.m)) AS num
  FROM x a JOIN x b ON a.gpu_type = b.gpu_type AND b.t > a.t JOIN s ON s.gpu_type = a.gpu_type
  GROUP BY a.gpu_type, b.t - a.t
)
SELECT l.gpu_type, CAST(l.lag AS INTEGER) AS lag, CAST(s.n AS INTEGER) AS n,
       CASE WHEN d.denom <> 0 THEN coalesce(num.num, 0.0) / d.denom END AS autocorr,
       1.959964 / sqrt(s.n) AS band95, 2.575829 / sqrt(s.n) AS band99
FROM lags l JOIN s USING (gpu_type) JOIN d USING (gpu_type)
LEFT JOIN num ON num.gpu_type = l.gpu_type AND num.lag = l.lag
"""


def _density_sql(values_sql: str, clip: bool) -> str:
    lo = "greatest(lo_v - 3 * h, 0.0)" if clip else "lo_v - 3 * h"
    hi = "least(hi_v + 3 * h, 100.0)" if clip else "hi_v + 3 * h"
    return f"""
WITH v AS ({values_sql}),
st AS (
  SELECT gpu_type, count(*) AS n, stddev_samp(v) * pow(count(*), -0.2) AS h, min(v) AS lo_v, max(v) AS hi_v
  FROM v GROUP BY gpu_type HAVING count(*) >= 2 AND stddev_samp(v) > 0
),
g AS (
  SELECT gpu_type, n, h, {lo} AS lo, {hi} AS hi, CAST(unnest(range(0, 200)) AS INTEGER) AS point FROM st
),
grid AS (
  SELECT gpu_type, n, h, point, CASE WHEN point = 199 THEN hi ELSE lo + point * ((hi - lo) / 199.0) END AS x FROM g
)
SELECT grid.gpu_type, grid.point, grid.x,
       sum(exp(-pow((grid.x - v.v) / grid.h, 2) / 2.0)) / (grid.n * grid.h * sqrt(2 * pi())) AS density
FROM grid JOIN v ON v.gpu_type = grid.gpu_type
GROUP BY grid.gpu_type, grid.point, grid.x, grid.n, grid.h
"""


QUEUE_TREND_DENSITY_SQL = _density_sql(
    "SELECT gpu_type, queue_trend AS v FROM feature_table WHERE queue_trend <> 0", clip=False
)

SATURATION_DENSITY_SQL = _density_sql(
    "SELECT gpu_type, util_max_pct AS v FROM pool_saturation_panel WHERE util_max_pct > 0", clip=True
)

SATURATION_BOX_STATS_SQL = """
WITH v AS (SELECT gpu_type, util_max_pct AS v FROM pool_saturation_panel WHERE util_max_pct IS NOT NULL),
q AS (
  SELECT gpu_type, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
         quantile_cont(v, 0.75) AS q3 FROM v GROUP BY gpu_type
)
SELECT q.gpu_type, CAST(q.n AS BIGINT) AS n, q.q1, q.median, q.q3,
       min(v.v) FILTER (WHERE v.v >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
       max(v.v) FILTER (WHERE v.v <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high,
       CAST(count(*) FILTER (WHERE v.v < q.q1 - 1.5 * (q.q3 - q.q1) OR v.v > q.q3 + 1.5 * (q.q3 - q.q1)) AS BIGINT)
         AS outliers
FROM q JOIN v USING (gpu_type) GROUP BY q.gpu_type, q.n, q.q1, q.median, q.q3
"""

SATURATION_THRESHOLD_COUNTS_SQL = """
SELECT gpu_type, CAST(count(util_max_pct) AS BIGINT) AS bins,
       CAST(count(*) FILTER (WHERE util_max_pct < 20) AS BIGINT) AS below_20,
       CAST(count(*) FILTER (WHERE util_max_pct > 100) AS BIGINT) AS above_100
FROM pool_saturation_panel GROUP BY gpu_type
"""

SATURATION_PROFILE_SQL = """
SELECT p.gpu_type, c.total_capacity, b.n, b.q1, b.median, b.q3, b.whisker_low, b.whisker_high, b.outliers,
       t.bins, t.below_20, t.above_100,
       CAST(coalesce(w.week_bins, 0) AS BIGINT) AS week_bins,
       CAST(coalesce(w.week_wasting_bins, 0) AS BIGINT) AS week_wasting_bins,
       coalesce(w.week_waste_gpus, 0.0) AS week_waste_gpus
FROM (SELECT DISTINCT gpu_type FROM pool_saturation_panel) p
LEFT JOIN capacity_inventory c USING (gpu_type)
LEFT JOIN saturation_box_stats b USING (gpu_type)
LEFT JOIN saturation_threshold_counts t USING (gpu_type)
LEFT JOIN (SELECT gpu_type, count(*) AS week_bins, count(*) FILTER (WHERE wasting) AS week_wasting_bins,
                  list_reduce(list_sort(list(waste_gpus)), lambda a, b: a + b) AS week_waste_gpus
           FROM first_week_reservation_waste GROUP BY gpu_type) w USING (gpu_type)
"""

POOL_UTILISATION_SERIES_SQL = """
SELECT gpu_type, datetime, avg(util_mean) AS util_mean FROM feature_table GROUP BY gpu_type, datetime
"""

WEEKLY_PEAK_PROFILE_SQL = """
SELECT gpu_type, CAST(isodow(lt) - 1 AS INTEGER) AS day_of_week,
       CAST(hour(lt) * 2 + floor(minute(lt) / 30) AS INTEGER) AS half_hour,
       CAST(count(*) AS BIGINT) AS bins,
       list_reduce(list_sort(list(util_max)), lambda a, b: a + b) / count(util_max) AS mean_peak,
       max(util_max) AS max_peak
FROM (SELECT *, TIMESTAMP '1970-01-01 08:00:00' + to_seconds(CAST(epoch(datetime) AS BIGINT)) AS lt
      FROM feature_table) f
GROUP BY 1, 2, 3
"""


def queue_wait_percentiles(queue: DataFrame) -> DataFrame:
    """Per pool: tasks, finished waits, tasks still waiting, and the wait's percentiles in seconds.

    ``queue`` has submit_time and start_time; a start before the submit time counts as a negative wait.
    """
    wait = F.col("start_time") - F.col("submit_time")
    marks = F.percentile_approx("wait", F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99)), 10_000)
    return queue.select("gpu_type", "submit_time", "start_time", wait.alias("wait")).groupBy("gpu_type").agg(
        F.count(F.lit(1)).alias("tasks"),
        F.count("wait").alias("waits"),
        F.count_if(F.col("submit_time").isNotNull() & F.col("start_time").isNull()).alias("still_waiting"),
        F.max("wait").alias("longest"),
        marks.alias("marks"),
    ).select("gpu_type", "tasks", "waits", "still_waiting", "longest", *(F.get("marks", i).alias(p) for i, p in enumerate(("p50", "p90", "p99"))))
