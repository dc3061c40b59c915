"""Forecast backtest per priced pool, as ``(spark, root)`` queries.

The feature table is split chronologically per pool; forecasters are fitted
on the training rows of all priced pools in the same passes and priced on
the test rows. The persistence forecast (tomorrow's peak = today's peak at
the same half hour) needs no fit and is the yardstick for the models.
"""

from __future__ import annotations

import logging
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetcast.operators import cost, linear_quantile
from fleetcast.operators.boosted_quantile import BoostingParams, fit_boosted_quantile, predict_boosted
from fleetcast.plans.features import FEATURE_CTES, pipeline
from fleetcast.session import checkpoint_root
from fleetcast.sqltext import with_ctes

FIT_SCHEMA = T.StructType([
    T.StructField("gpu_type", T.StringType()),
    T.StructField("n_train", T.LongType()),
    T.StructField("intercept", T.DoubleType()),
    T.StructField("coefficients", T.ArrayType(T.DoubleType())),
    T.StructField("train_loss", T.DoubleType()),
    T.StructField("iterations", T.IntegerType()),
])

log = logging.getLogger(__name__)


def split(spark: SparkSession, root: str) -> DataFrame:
    return cost.train_test_split(pipeline(spark, root).features)


def pool_train_test_split(spark: SparkSession, root: str) -> DataFrame:
    """Feature rows of each pool marked train (first 80%) or test."""
    return split(spark, root)


def feature_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Feature, training and test rows per pool."""
    return cost.row_counts(split(spark, root))


def feature_scaling_stats(spark: SparkSession, root: str) -> DataFrame:
    """Training mean and population deviation per priced pool and feature."""
    return cost.scaling_stats(split(spark, root), cost.price_table(spark))


def persistence_forecast_cost(spark: SparkSession, root: str) -> DataFrame:
    """Waste, shortage and cost per priced pool of the persistence forecast."""
    prices = cost.price_table(spark)
    return cost.forecast_cost(cost.persistence_scored(split(spark, root), prices), prices)


def persistence_shortage_window(spark: SparkSession, root: str) -> DataFrame:
    """The latest 240 test half hours per priced pool under the persistence forecast."""
    prices = cost.price_table(spark)
    return cost.shortage_window(cost.persistence_scored(split(spark, root), prices))


class Forecasters:
    """Both forecasters of one table of split rows, each fitted once per priced pool.

    ``by`` names the columns that tell apart the groups to fit. Rows marked ``train`` are
    learned from, and all rows are scored. Results live as long as the object, so a new one
    always sees the current tables.
    """

    def __init__(self, split_rows: DataFrame, params: BoostingParams = BoostingParams(), by: list[str] = cost.POOL):
        self.spark = split_rows.sparkSession
        self.params = params
        self.by = by
        self.prices = cost.price_table(self.spark)
        self._split = split_rows

    @cached_property
    def rows(self) -> DataFrame:
        """Split rows of priced pools, checkpointed: both models read them."""
        checkpoint_root(self.spark)
        return cost.priced(self._split, self.prices).drop("price").checkpoint(eager=True)

    @cached_property
    def standardized(self) -> DataFrame:
        """The same rows with features scaled by their training mean and deviation."""
        return linear_quantile.standardize(self.rows, cost.scaling_stats(self.rows, self.prices, self.by), self.by).checkpoint(eager=True)

    @cached_property
    def linear_fits(self) -> list[dict]:
        """One linear fit per pool with training rows."""
        fits = [r.asDict() for r in linear_quantile.fit_linear_quantile(self.standardized.where(F.col("split") == "train"), by=self.by).collect()]
        for fit in fits:
            if not fit["converged"]:
                log.warning("linear fit of pool %s stopped after %d passes without converging", fit["gpu_type"], fit["iterations"])
        return fits

    @cached_property
    def linear_scored(self) -> DataFrame:
        """All rows of fitted pools with the linear model's prediction."""
        return linear_quantile.predict(self.standardized, self.linear_fits, by=self.by).select(*self.by, "datetime", "split", "target", "prediction")

    @cached_property
    def boosted_model(self) -> DataFrame:
        """The nodes of one boosted model per pool with training rows, written."""
        return fit_boosted_quantile(self.rows.where(F.col("split") == "train"), self.params, by=self.by).checkpoint(eager=True)

    @cached_property
    def boosted_scored(self) -> DataFrame:
        """All rows of pools with training rows, with the written boosted model's prediction."""
        return predict_boosted(self.rows, self.boosted_model, by=self.by).select(*self.by, "datetime", "split", "target", "prediction").checkpoint(eager=True)

    @cached_property
    def test_rows(self) -> DataFrame:
        """Test half hours with the actual peak and the forecast of each model."""
        def scored(df: DataFrame, model: str) -> DataFrame:
            return df.where(F.col("split") == "test").select(
                *self.by, F.lit(model).alias("model"), "datetime", F.col("target").alias("actual"),
                F.col("prediction").alias("forecast"),
            )

        return scored(self.linear_scored, "linear").unionByName(scored(self.boosted_scored, "boosted"))


class Backtest(Forecasters):
    """The forecasters of each priced pool, priced on its test rows."""

    def costs(self) -> DataFrame:
        """Per priced pool and model: waste, shortage and cost on the test period, or why it was skipped."""
        counts = self.rows.groupBy("gpu_type").agg(
            F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("split") == "train", 1)).alias("n_train")
        )
        per_model = self.test_rows.groupBy("gpu_type", "model").agg(
            F.count(F.lit(1)).alias("n_test"),
            F.count(F.when(F.col("actual").isNull() | F.col("forecast").isNull(), 1)).alias("_missing"),
            F.sum(cost_waste()).alias("_waste"),
            F.sum(cost_shortage()).alias("_shortage"),
        )
        trained = counts.where(F.col("n_train") > 0).select(
            "*", F.explode(F.array(F.lit("linear"), F.lit("boosted"))).alias("model")
        )
        ok_rows = trained.join(per_model, ["gpu_type", "model"], "left").join(F.broadcast(self.prices), "gpu_type")
        ok = F.col("_missing") == 0
        waste = F.when(ok, F.col("_waste"))
        short = F.when(ok, F.col("_shortage"))
        costed = ok_rows.select(
            "gpu_type", "model", F.lit("ok").alias("status"), "price",
            F.col("n_train").cast("bigint").alias("n_train"),
            F.coalesce("n_test", F.lit(0)).cast("bigint").alias("n_test"),
            waste.alias("waste"), short.alias("shortage"),
            (F.col("price") * (waste + F.lit(cost.shortage_penalty()) * short)).alias("cost"),
        )
        skipped = self.prices.join(counts, "gpu_type", "left").where(
            F.col("n_train").isNull() | (F.col("n_train") == 0)
        ).select(
            "gpu_type", F.lit(None).cast("string").alias("model"),
            F.when(F.col("rows").isNull(), F.lit("no_rows")).otherwise(F.lit("no_training_rows")).alias("status"),
            "price",
            F.coalesce("n_train", F.lit(0)).cast("bigint").alias("n_train"),
            (F.coalesce("rows", F.lit(0)) - F.coalesce("n_train", F.lit(0))).cast("bigint").alias("n_test"),
            F.lit(None).cast("double").alias("waste"), F.lit(None).cast("double").alias("shortage"),
            F.lit(None).cast("double").alias("cost"),
        )
        return costed.unionByName(skipped)

    def residuals(self) -> DataFrame:
        """Signed error and pinball loss of each test half hour and model; positive errors are shortages."""
        error = F.col("actual") - F.col("forecast")
        return self.test_rows.select("*", error.alias("error"), linear_quantile.pinball(error, cost.QUANTILE).alias("pinball"))


def backtest(spark: SparkSession, root: str) -> Backtest:
    """The forecasters on the feature table of ``root``."""
    return Backtest(split(spark, root))


def linear_quantile_fit(spark: SparkSession, root: str) -> DataFrame:
    """Per priced pool: the linear 0.95-quantile fit on standardised features and its training loss."""
    fits = backtest(spark, root).linear_fits
    return spark.createDataFrame([{k: f[k] for k in FIT_SCHEMA.fieldNames()} for f in fits], FIT_SCHEMA)


def linear_quantile_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Test half hours of each fitted priced pool with the linear model's forecast."""
    return backtest(spark, root).linear_scored.where(F.col("split") == "test").select(
        "gpu_type", "datetime", F.col("target").alias("actual"), "prediction"
    )


def boosted_quantile_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Test half hours of each priced pool with the forecast of 200 boosted trees."""
    return backtest(spark, root).boosted_scored.where(F.col("split") == "test").select(
        "gpu_type", "datetime", F.col("target").alias("actual"), "prediction"
    )


def boosted_quantile_model(spark: SparkSession, root: str) -> DataFrame:
    """The boosted forecaster of each priced pool as a table of tree nodes, from which any half hour can be scored."""
    return backtest(spark, root).boosted_model


def feature_ablation(split_rows: DataFrame) -> DataFrame:
    """The linear forecaster of each priced pool fitted without each of its features in turn, and with all of them.

    A feature that is left out is constant, which adds nothing to a fit with an intercept.
    """
    left_out = F.explode(F.array(F.lit("none"), *map(F.lit, cost.FEATURES)))
    rows = split_rows.withColumn("left_out", left_out)
    kept = {f: F.when(F.col("left_out") != f, F.col(f).cast("double")).otherwise(0.0) for f in cost.FEATURES}
    models = Forecasters(rows.withColumns(kept), by=["gpu_type", "left_out"])
    fits = split_rows.sparkSession.createDataFrame(
        [(f["gpu_type"], f["left_out"], f["n_train"], f["train_loss"], f["lower_bound"]) for f in models.linear_fits],
        "gpu_type string, left_out string, n_train bigint, train_loss double, lower_bound double")
    tested = models.linear_scored.where("split = 'test'").select("gpu_type", "left_out", F.col("target").alias("actual"), F.col("prediction").alias("forecast"))
    spent = cost_waste() + F.lit(cost.shortage_penalty()) * cost_shortage()
    costs = cost.priced(tested, models.prices).groupBy("gpu_type", "left_out").agg(F.sum(F.col("price") * spent).alias("test_cost"))
    return fits.join(costs, ["gpu_type", "left_out"], "left")


def forecast_feature_ablation(spark: SparkSession, root: str) -> DataFrame:
    """What each priced pool's linear forecast loses without each of its features."""
    return feature_ablation(split(spark, root))


def quantile_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Per priced pool and model: waste, shortage and cost on the test period, or why it was skipped."""
    return backtest(spark, root).costs()


def pool_forecast_residuals(spark: SparkSession, root: str) -> DataFrame:
    """Signed forecast error and pinball loss per pool, model and test half hour."""
    return backtest(spark, root).residuals()


def cost_waste():
    return cost.waste(F.col("actual"), F.col("forecast"))


def cost_shortage():
    return cost.shortage(F.col("actual"), F.col("forecast"))


def model_shortage_window(spark: SparkSession, root: str) -> DataFrame:
    """Latest 240 test half hours per priced pool and model, with the shortfall flag."""
    return cost.shortage_window(backtest(spark, root).test_rows, group=["model"]).drop("shortfall_gpus")


def fleet_forecast_cost(spark: SparkSession, root: str) -> DataFrame:
    """Fleet cost when each pool uses its cheaper forecaster on the test period."""
    return cost.cheapest_total(quantile_backtest(spark, root), cost.price_table(spark))


BACKTEST_CTES = FEATURE_CTES + cost.COST_CTES


def _stage(name: str) -> str:
    return with_ctes(BACKTEST_CTES, f"SELECT * FROM {name}")


REFERENCE_SQL = {
    "pool_train_test_split": _stage("pool_train_test_split"),
    "feature_row_counts": _stage("feature_row_counts"),
    "feature_scaling_stats": _stage("feature_scaling_stats"),
    "persistence_forecast_cost": _stage("persistence_forecast_cost"),
    "persistence_shortage_window": _stage("persistence_shortage_window"),
}
