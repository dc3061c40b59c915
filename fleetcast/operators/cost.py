"""Train/test split, scaling statistics, and the price of a forecast.

A forecast of tomorrow's peak provisions that many GPUs: GPUs above the
actual peak are waste, GPUs below it are shortage. Shortage is penalised
``q / (1 - q)`` times as much as waste, which makes the ``q``-quantile the
cost-minimising forecast; the cost is the pool's unit price times
``waste + q / (1 - q) x shortage``.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetcast.functions.columns import ordered_sum, shortage, waste

# Unit price per priced pool; other pools are not evaluated.
GPU_PRICES = {"V100": 10.0, "P100": 5.0, "T4": 2.0, "MISC": 1.0}

# Model inputs, in this order, and the forecast target.
FEATURES = ["util_mean", "util_max", "plan_mean", "queue_trend", "lag_util_max_24h", "hour_sin", "hour_cos",
            "day_of_week"]
TARGET = "target_util_max_24h"
# Models are fitted per pool unless told otherwise.
POOL = ["gpu_type"]
QUANTILE = 0.95
TRAIN_FRACTION = 0.8


def shortage_penalty(q: float = QUANTILE) -> float:
    """``q / (1 - q)`` computed on the decimal value of ``q`` (19 for 0.95)."""
    if not 0 < q < 1:
        raise ValueError("quantile must lie strictly between 0 and 1")
    d = Decimal(str(q))
    return float(d / (1 - d))


def price_table(spark: SparkSession, prices: dict[str, float] | None = None) -> DataFrame:
    """The priced pools as a small DataFrame (gpu_type, price)."""
    prices = prices or GPU_PRICES
    schema = T.StructType([T.StructField("gpu_type", T.StringType(), False),
                           T.StructField("price", T.DoubleType(), False)])
    return spark.createDataFrame(list(prices.items()), schema)


def train_test_split(features: DataFrame, fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Chronological split per pool: the first ``floor(fraction n)`` rows train, the rest test.

    The windows run over one pool's half-hour rows, bounded by the trace's span.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("fraction must lie in [0, 1]")
    pool = Window.partitionBy("gpu_type")
    pos = F.row_number().over(pool.orderBy("datetime"))
    n = F.count(F.lit(1)).over(pool)
    # Decimal arithmetic keeps floor(0.8 n) exact.
    limit = F.floor(n.cast("decimal(20,0)") * F.lit(Decimal(str(fraction))))
    return features.select(
        "gpu_type", "datetime",
        F.when(pos <= limit, F.lit("train")).otherwise(F.lit("test")).alias("split"),
        *FEATURES,
        F.col(TARGET).alias("target"),
    )


def row_counts(split: DataFrame) -> DataFrame:
    """Rows per pool and how many train and test."""
    return split.groupBy("gpu_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("split") == "train", 1)).alias("train_rows"),
        F.count(F.when(F.col("split") == "test", 1)).alias("test_rows"),
    )


def select_pool(df: DataFrame, pool: str) -> DataFrame:
    """Rows of one pool; raises ``ValueError`` when the pool has none."""
    rows = df.where(F.col("gpu_type") == pool)
    if rows.isEmpty():
        raise ValueError(f"no rows for pool {pool}")
    return rows


def pools(df: DataFrame) -> DataFrame:
    """The distinct pools of a table, in name order (the first is the default pool)."""
    return df.select("gpu_type").distinct().orderBy("gpu_type")


def priced(df: DataFrame, prices: DataFrame) -> DataFrame:
    """Rows of priced pools, with their unit price (the price list is a handful of rows)."""
    return df.join(F.broadcast(prices), "gpu_type", "inner")


def scaling_stats(split: DataFrame, prices: DataFrame, by: list[str] = POOL) -> DataFrame:
    """Per priced pool (or group of the columns ``by``) and feature: training mean, population deviation, and scale (1 for constant)."""
    train = priced(split.where(F.col("split") == "train"), prices)
    stack = ", ".join(f"'{f}', CAST({f} AS DOUBLE)" for f in FEATURES)
    long = train.select(*by, F.expr(f"stack({len(FEATURES)}, {stack}) AS (feature, x)"))
    # Two passes with sums in sorted order (a pool's training rows are
    # bounded by its half hours): exact mean first, then the deviation.
    means = long.groupBy(*by, "feature").agg(
        (ordered_sum("x") / F.count("x")).alias("mean"), (F.min("x") == F.max("x")).alias("constant")
    )
    dev = long.join(F.broadcast(means), [*by, "feature"]).select(
        *by, "feature", "mean", "constant", ((F.col("x") - F.col("mean")) * (F.col("x") - F.col("mean"))).alias("d2")
    )
    stats = dev.groupBy(*by, "feature", "mean", "constant").agg(
        # The mean of equal values can miss them by a rounding error.
        F.when(F.col("constant"), F.lit(0.0)).otherwise(F.sqrt(ordered_sum("d2") / F.count("d2"))).alias("std")
    )
    return stats.select(
        *by, "feature", "mean", "std",
        F.when(F.col("std") == 0, F.lit(1.0)).otherwise(F.col("std")).alias("scale"),
    )


def forecast_cost(scored: DataFrame, prices: DataFrame, q: float = QUANTILE,
                  group: list[str] | None = None) -> DataFrame:
    """Per priced pool (and ``group`` columns): n_test, waste, shortage, cost and status.

    ``scored`` holds test rows with ``actual`` and ``forecast``. A NULL on
    either side makes the pool's measures NULL rather than free. Priced
    pools without rows get ``n_test`` 0, NULL measures and status ``no_rows``.
    """
    group = group or []
    a, f = F.col("actual"), F.col("forecast")
    missing = F.count(F.when(a.isNull() | f.isNull(), 1))
    per_pool = scored.groupBy("gpu_type", *group).agg(
        F.count(F.lit(1)).alias("n_test"),
        missing.alias("_missing"),
        F.sum(waste(a, f)).alias("_waste"),
        F.sum(shortage(a, f)).alias("_shortage"),
    )
    ok = F.col("_missing") == 0
    out = prices.join(per_pool, "gpu_type", "left")
    waste_sum = F.when(ok, F.col("_waste"))
    short_sum = F.when(ok, F.col("_shortage"))
    return out.select(
        "gpu_type", *group, "price",
        F.coalesce("n_test", F.lit(0)).cast("bigint").alias("n_test"),
        waste_sum.alias("waste"),
        short_sum.alias("shortage"),
        (F.col("price") * (waste_sum + F.lit(shortage_penalty(q)) * short_sum)).alias("cost"),
        F.when(F.col("n_test").isNull(), F.lit("no_rows")).otherwise(F.lit("ok")).alias("status"),
    )


def persistence_scored(split: DataFrame, prices: DataFrame) -> DataFrame:
    """Test rows of priced pools forecast by the same half hour one day earlier."""
    test = priced(split.where(F.col("split") == "test"), prices)
    return test.select("gpu_type", "datetime", F.col("target").alias("actual"),
                       F.col("lag_util_max_24h").alias("forecast"))


def shortage_window(scored: DataFrame, window: int = 240, group: list[str] | None = None) -> DataFrame:
    """The latest ``window`` scored rows per pool (and group), with the shortfall flag and size."""
    group = group or []
    pos = F.row_number().over(Window.partitionBy("gpu_type", *group).orderBy(F.desc("datetime")))
    latest = scored.select("*", pos.alias("_pos")).where(F.col("_pos") <= window)
    a, f = F.col("actual"), F.col("forecast")
    return latest.select(
        "gpu_type", *group, "datetime", "actual", "forecast",
        (a > f).alias("shortfall"),
        shortage(a, f).alias("shortfall_gpus"),
    )


def cheapest_total(costs: DataFrame, prices: DataFrame) -> DataFrame:
    """Fleet total using the cheaper model per costed pool; the other priced pools are listed as skipped."""
    ok = costs.where(F.col("status") == "ok").groupBy("gpu_type").agg(F.min("cost").alias("best"))
    skipped = prices.join(ok, "gpu_type", "left_anti").agg(
        F.array_sort(F.collect_list("gpu_type")).alias("skipped_pools")
    )
    total = ok.agg(F.sum("best").alias("total_cost"), F.count(F.lit(1)).cast("int").alias("pools_costed"))
    return total.select(
        "total_cost", "pools_costed", skipped.select("skipped_pools").scalar().alias("skipped_pools")
    )


def _stack_sql() -> str:
    return " UNION ALL ".join(
        f"SELECT gpu_type, '{f}' AS feature, CAST({f} AS DOUBLE) AS x FROM train" for f in FEATURES
    )


PRICES_SQL = "SELECT * FROM (VALUES " + ", ".join(
    f"('{k}', {v!r})" for k, v in GPU_PRICES.items()
) + ") p(gpu_type, price)"

POOL_TRAIN_TEST_SPLIT_SQL = f"""
SELECT gpu_type, datetime,
       CASE WHEN row_number() OVER (PARTITION BY gpu_type ORDER BY datetime)
                 <= floor(count(*) OVER (PARTITION BY gpu_type) * 0.8) THEN 'train' ELSE 'test' END AS split,
       {", ".join(FEATURES)}, target_util_max_24h AS target
FROM feature_table
"""

FEATURE_ROW_COUNTS_SQL = """
SELECT gpu_type, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE split = 'train') AS BIGINT) AS train_rows,
       CAST(count(*) FILTER (WHERE split = 'test') AS BIGINT) AS test_rows
FROM pool_train_test_split GROUP BY gpu_type
"""

FEATURE_SCALING_STATS_SQL = f"""
WITH train AS (SELECT s.* FROM pool_train_test_split s JOIN prices USING (gpu_type) WHERE split = 'train'),
long AS ({_stack_sql()}),
means AS (SELECT gpu_type, feature, list_reduce(list_sort(list(x)), lambda a, b: a + b) / count(x) AS mean
          FROM long GROUP BY gpu_type, feature),
stats AS (SELECT l.gpu_type, l.feature, m.mean,
                 sqrt(list_reduce(list_sort(list((l.x - m.mean) * (l.x - m.mean))), lambda a, b: a + b) / count(l.x))
                   AS std
          FROM long l JOIN means m USING (gpu_type, feature) GROUP BY l.gpu_type, l.feature, m.mean)
SELECT gpu_type, feature, mean, std, CASE WHEN std = 0 THEN 1.0 ELSE std END AS scale FROM stats
"""

PERSISTENCE_SCORED_SQL = """
SELECT s.gpu_type, s.datetime, s.target AS actual, s.lag_util_max_24h AS forecast
FROM pool_train_test_split s JOIN prices USING (gpu_type) WHERE split = 'test'
"""

PERSISTENCE_FORECAST_COST_SQL = """
SELECT p.gpu_type, p.price, CAST(coalesce(c.n_test, 0) AS BIGINT) AS n_test,
       CASE WHEN c.missing = 0 THEN c.waste END AS waste,
       CASE WHEN c.missing = 0 THEN c.shortage END AS shortage,
       p.price * (CASE WHEN c.missing = 0 THEN c.waste END + 19.0 * CASE WHEN c.missing = 0 THEN c.shortage END)
         AS cost,
       CASE WHEN c.n_test IS NULL THEN 'no_rows' ELSE 'ok' END AS status
FROM prices p LEFT JOIN (
  SELECT gpu_type, count(*) AS n_test,
         count(*) FILTER (WHERE actual IS NULL OR forecast IS NULL) AS missing,
         sum(greatest(0.0, forecast - actual)) AS waste, sum(greatest(0.0, actual - forecast)) AS shortage
  FROM persistence_scored GROUP BY gpu_type
) c USING (gpu_type)
"""

PERSISTENCE_SHORTAGE_WINDOW_SQL = """
SELECT gpu_type, datetime, actual, forecast, actual > forecast AS shortfall,
       CASE WHEN actual IS NOT NULL AND forecast IS NOT NULL THEN greatest(0.0, actual - forecast) END
         AS shortfall_gpus
FROM persistence_scored
QUALIFY row_number() OVER (PARTITION BY gpu_type ORDER BY datetime DESC) <= 240
"""

COST_CTES = [
    ("prices", PRICES_SQL),
    ("pool_train_test_split", POOL_TRAIN_TEST_SPLIT_SQL),
    ("feature_row_counts", FEATURE_ROW_COUNTS_SQL),
    ("feature_scaling_stats", FEATURE_SCALING_STATS_SQL),
    ("persistence_scored", PERSISTENCE_SCORED_SQL),
    ("persistence_forecast_cost", PERSISTENCE_FORECAST_COST_SQL),
    ("persistence_shortage_window", PERSISTENCE_SHORTAGE_WINDOW_SQL),
]

