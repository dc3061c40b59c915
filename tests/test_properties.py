"""Results do not depend on the session time zone, partitioning or row order; files round-trip exactly."""

import pytest
from pyspark.sql import functions as F

from fleetcast.plans import features
from fleetcast.plans.features import FeaturePipeline
from fleetcast.session import scratch_path
from fleetcast.sources import feature_files
from fleetcast.sources.trace_tables import read_trace
from helpers import data_root, epoch_timestamps


def _rows(df):
    return sorted(tuple(r) for r in epoch_timestamps(df).collect())


@pytest.fixture
def restore_conf(spark):
    saved = {k: spark.conf.get(k) for k in ("spark.sql.session.timeZone", "spark.sql.shuffle.partitions")}
    yield
    for key, value in saved.items():
        spark.conf.set(key, value)


def test_independent_of_session_zone_and_partitions(spark, restore_conf):
    root = data_root("sf0.01")
    baseline = _rows(features.feature_table_build(spark, root))
    for zone, partitions in (("UTC", "3"), ("Asia/Kolkata", "17")):
        spark.conf.set("spark.sql.session.timeZone", zone)
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        assert _rows(features.feature_table_build(spark, root)) == baseline


def test_independent_of_row_order(spark):
    root = data_root("sf0.01")
    tables = read_trace(spark, root)
    shuffled = type(tables)(*(t.repartition(7, F.rand(seed=5)) for t in tables))
    a = FeaturePipeline(tables, materialize=False).bin_stats
    b = FeaturePipeline(shuffled, materialize=False).bin_stats
    assert _rows(a) == _rows(b)


def test_feature_files_round_trip_exactly(spark):
    root = data_root("sf0.01")
    built = features.feature_table_build(spark, root)
    paths = features.write_feature_table(built, scratch_path(spark, "roundtrip-test"))
    with open(f"{paths['csv'].replace('file:', '', 1)}/" + _first_csv(paths["csv"])) as handle:
        header, first = handle.readline().strip(), handle.readline()
    assert header.startswith("datetime,gpu_type,util_mean")
    assert first[:19].count(":") == 2 and first[19:25] == "+08:00"
    expected = _rows(built)
    assert _rows(feature_files.read_features_csv(spark, paths["csv"])) == expected
    assert _rows(feature_files.read_features_parquet(spark, paths["parquet"])) == expected


def _first_csv(folder):
    import os

    return sorted(n for n in os.listdir(folder.replace("file:", "", 1)) if n.endswith(".csv"))[0]


def test_feature_laws_hold(spark):
    checks = {r.check: r.violations for r in features.feature_table_checks(spark, data_root("sf0.01")).collect()}
    assert checks == {name: 0 for name in ("duplicate_key", "null_value", "mean_above_max", "gap",
                                           "target_lag_mismatch", "bad_weekday")}
