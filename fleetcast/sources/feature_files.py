"""Writing and reading the feature table.

Two forms: headered CSV with ``datetime`` as local cluster time with its
offset (``yyyy-MM-dd HH:mm:ss+08:00``), for people and spreadsheets; and
Parquet partitioned by pool, for the forecasting and profiling jobs, which
then read only the pools they need. Both are written with overwrite and
read back with the declared schema, so nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetcast.functions.calendar import CLUSTER_TZ

FEATURE_SCHEMA = T.StructType([
    T.StructField("datetime", T.TimestampType()),
    T.StructField("gpu_type", T.StringType()),
    T.StructField("util_mean", T.DoubleType()),
    T.StructField("util_max", T.DoubleType()),
    T.StructField("plan_mean", T.DoubleType()),
    T.StructField("queue_trend", T.DoubleType()),
    T.StructField("target_util_max_24h", T.DoubleType()),
    T.StructField("lag_util_max_24h", T.DoubleType()),
    T.StructField("hour_sin", T.DoubleType()),
    T.StructField("hour_cos", T.DoubleType()),
    T.StructField("day_of_week", T.IntegerType()),
])

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ssXXX"

# Pool names are kept as they are: spaces around them, and an empty name apart from a missing one.
EXACT_TEXT = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "nullValue": "\\N"}


def write_features_csv(features: DataFrame, path: str, tz: str = CLUSTER_TZ) -> None:
    """Headered CSV, replacing earlier output; times in ``tz`` with their offset."""
    (features.select(*FEATURE_SCHEMA.fieldNames()).write.mode("overwrite")
     .option("header", True).options(**EXACT_TEXT).option("timestampFormat", TIMESTAMP_FORMAT).option("timeZone", tz)
     .csv(path))


def read_features_csv(spark: SparkSession, path: str, tz: str = CLUSTER_TZ) -> DataFrame:
    """The CSV form read back with the declared schema."""
    return (spark.read.schema(FEATURE_SCHEMA).option("header", True).options(**EXACT_TEXT)
            .option("timestampFormat", TIMESTAMP_FORMAT).option("timeZone", tz).option("mode", "FAILFAST")
            .csv(path))


def write_features_parquet(features: DataFrame, path: str) -> None:
    """Parquet with one folder per pool (``gpu_type=...``), replacing earlier output."""
    features.select(*FEATURE_SCHEMA.fieldNames()).write.mode("overwrite").partitionBy("gpu_type").parquet(path)


def read_features_parquet(spark: SparkSession, path: str) -> DataFrame:
    """The Parquet form read back, columns in the declared order.

    A folder name cannot hold an empty pool name and reads back as null. Features
    always have a pool, so null can only mean the empty name.
    """
    rows = spark.read.schema(FEATURE_SCHEMA).parquet(path)
    return rows.withColumn("gpu_type", F.coalesce("gpu_type", F.lit(""))).select(*FEATURE_SCHEMA.fieldNames())
