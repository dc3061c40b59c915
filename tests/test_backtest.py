"""The backtest on small made-up feature rows."""

import pytest
from pyspark.sql import functions as F

from fleetcast.operators import cost, diagnostics

FEATURES = cost.FEATURES


def split_rows(spark, rows):
    """``rows`` of (pool, half hour, split, feature value, target); all features share the value."""
    df = spark.createDataFrame(rows, "gpu_type string, t int, split string, x double, target double")
    return df.select("gpu_type", F.timestamp_seconds(F.col("t") * 1800).alias("datetime"), "split", *(F.col("x").alias(f) for f in FEATURES), "target")


def test_constant_features_have_scale_one(spark):
    rows = split_rows(spark, [("V100", t, "train", 0.8, 1.0) for t in range(1000)])
    stats = cost.scaling_stats(rows, cost.price_table(spark)).collect()
    assert {(r["std"], r["scale"]) for r in stats} == {(0.0, 1.0)}


def test_a_constant_series_has_no_autocorrelation(spark):
    rows = split_rows(spark, [("V100", t, "train", 0.8, 1.0) for t in range(100)])
    assert {r.autocorr for r in diagnostics.peak_autocorrelation(rows.withColumn("util_max", F.lit(0.8))).collect()} == {None}


def test_queue_waits(spark):
    queue = spark.createDataFrame([("T4", 0.0, float(w)) for w in range(100)] + [("T4", 5.0, None), ("T4", None, 1.0), ("P100", 1.0, None)], "gpu_type string, submit_time double, start_time double")
    got = {r.gpu_type: tuple(r)[1:] for r in diagnostics.queue_wait_percentiles(queue).collect()}
    assert got["P100"] == (1, 0, 1, None, None, None, None)
    assert got["T4"][:4] == (102, 100, 1, 99.0)
    assert got["T4"][4:] == pytest.approx((49, 89, 98), abs=1)


def test_leaving_out_a_feature_never_lowers_the_loss(spark):
    from fleetcast.plans.backtest import feature_ablation

    rows = [("T4", t, "train" if t < 400 else "test", float(t % 7), float(t % 7) + t % 3) for t in range(500)]
    df = split_rows(spark, rows).withColumn("queue_trend", (F.unix_timestamp("datetime") / 1800 % 3).cast("double"))
    found = {r.left_out: r for r in feature_ablation(df).collect()}
    assert set(found) == {"none", *FEATURES}
    # Only queue_trend says something that no other feature does.
    assert found["none"].train_loss == pytest.approx(0, abs=1e-6) and found["queue_trend"].train_loss > 10 and found["util_max"].train_loss == pytest.approx(0, abs=1e-6)
    for r in found.values():
        assert r.n_train == 400 and r.lower_bound <= r.train_loss <= r.lower_bound + 1e-9 * max(1, r.train_loss)
    assert found["queue_trend"].test_cost > found["none"].test_cost
