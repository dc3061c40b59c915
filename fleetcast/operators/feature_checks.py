"""Laws the feature table must keep, counted as violations per check.

Run before forecasting: a correct build gives 0 everywhere. The checks use
aggregations and key joins only (the table has one row per pool and half
hour), so they cost a few shuffles of the feature table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcast.operators.panel import BIN_SECONDS, DAY_SECONDS


def _check(name: str, df: DataFrame, condition) -> DataFrame:
    return df.agg(F.count(F.when(condition, 1)).alias("violations")).select(
        F.lit(name).alias("check"), F.col("violations").cast("bigint")
    )


def feature_table_checks(features: DataFrame, step: int = BIN_SECONDS, horizon: int = DAY_SECONDS) -> DataFrame:
    """One row per check: duplicate_key, null_value, mean_above_max, gap, target_lag_mismatch, bad_weekday."""
    t = F.unix_seconds("datetime")
    rows = features.select("*", t.alias("_t"))
    keys = rows.groupBy("gpu_type", "_t").agg(F.count(F.lit(1)).alias("n"))
    duplicates = keys.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("violations")).select(
        F.lit("duplicate_key").alias("check"), F.col("violations").cast("bigint")
    )
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in features.columns])
    first = F.min("_t").over(Window.partitionBy("gpu_type"))
    earlier = rows.select("gpu_type", "_t", first.alias("_first")).where(F.col("_t") > F.col("_first"))
    previous = keys.select("gpu_type", (F.col("_t") + step).alias("_t"))
    gaps = earlier.join(previous, ["gpu_type", "_t"], "left_anti").agg(F.count(F.lit(1)).alias("violations")).select(
        F.lit("gap").alias("check"), F.col("violations").cast("bigint")
    )
    later = rows.select("gpu_type", (F.col("_t") - 2 * horizon).alias("_t"), F.col("lag_util_max_24h").alias("_lag"))
    mismatch = rows.join(later, ["gpu_type", "_t"], "inner").agg(
        F.count(F.when(~F.col("target_util_max_24h").eqNullSafe(F.col("_lag")), 1)).alias("violations")
    ).select(F.lit("target_lag_mismatch").alias("check"), F.col("violations").cast("bigint"))
    return reduce(DataFrame.unionByName, [
        duplicates,
        _check("null_value", rows, any_null),
        _check("mean_above_max", rows, F.col("util_mean") > F.col("util_max")),
        gaps,
        mismatch,
        _check("bad_weekday", rows, (F.col("day_of_week") < 0) | (F.col("day_of_week") > 6)),
    ])


FEATURE_KEYS_SQL = "SELECT *, epoch(datetime) AS t FROM feature_table"

FEATURE_TABLE_CHECKS_SQL = """
SELECT 'duplicate_key' AS "check", CAST(coalesce((SELECT sum(n - 1) FROM (SELECT count(*) AS n FROM feature_keys
        GROUP BY gpu_type, t)), 0) AS BIGINT) AS violations
UNION ALL SELECT 'null_value', CAST(count(*) FILTER (WHERE datetime IS NULL OR gpu_type IS NULL OR util_mean IS NULL
        OR util_max IS NULL OR plan_mean IS NULL OR queue_trend IS NULL OR target_util_max_24h IS NULL
        OR lag_util_max_24h IS NULL OR hour_sin IS NULL OR hour_cos IS NULL OR day_of_week IS NULL) AS BIGINT) FROM feature_keys
UNION ALL SELECT 'mean_above_max', CAST(count(*) FILTER (WHERE util_mean > util_max) AS BIGINT) FROM feature_keys
UNION ALL SELECT 'gap', CAST(count(*) AS BIGINT) FROM feature_keys a
  WHERE a.t > (SELECT min(t) FROM feature_keys b WHERE b.gpu_type = a.gpu_type)
    AND NOT EXISTS (SELECT 1 FROM feature_keys c WHERE c.gpu_type = a.gpu_type AND c.t = a.t - 1800)
UNION ALL SELECT 'target_lag_mismatch', CAST(count(*) FILTER (WHERE a.target_util_max_24h IS DISTINCT FROM
        b.lag_util_max_24h) AS BIGINT) FROM feature_keys a JOIN feature_keys b ON a.gpu_type = b.gpu_type AND b.t = a.t + 172800
UNION ALL SELECT 'bad_weekday', CAST(count(*) FILTER (WHERE day_of_week < 0 OR day_of_week > 6) AS BIGINT) FROM feature_keys
"""
