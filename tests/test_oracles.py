"""Every stage with a reference statement equals it on the shared test tables."""

import pytest

from fleetcast.plans import backtest, features, quality, saturation
from helpers import assert_same_rows, data_root, duckdb_frame, odd_root

CASES = [
    *((features, name) for name in features.REFERENCE_SQL if name != "feature_table_roundtrip"),
    *((quality, name) for name in quality.REFERENCE_SQL),
    *((saturation, name) for name in saturation.REFERENCE_SQL),
    *((backtest, name) for name in backtest.REFERENCE_SQL),
]


@pytest.mark.parametrize("module,name", CASES, ids=[name for _, name in CASES])
def test_matches_reference_sql(spark, module, name):
    root = data_root("sf0.01")
    assert_same_rows(getattr(module, name)(spark, root), duckdb_frame(root, module.REFERENCE_SQL[name]))


@pytest.mark.parametrize("name", ["pool_bin_stats", "pool_dense_panel", "feature_table_build", "cluster_load_series"])
def test_matches_reference_sql_on_dirty_tables(spark, name):
    # The odd tables repeat rows and keys and carry nulls everywhere.
    root = odd_root()
    assert_same_rows(getattr(features, name)(spark, root), duckdb_frame(root, features.REFERENCE_SQL[name]))


ODD_CASES = [
    *((quality, name) for name in quality.REFERENCE_SQL),
    *((backtest, name) for name in ("pool_train_test_split", "feature_scaling_stats", "persistence_forecast_cost")),
    *((saturation, name) for name in ("capacity_inventory", "saturation_profile", "peak_autocorrelation")),
    (features, "pool_running_levels"),
    (features, "steady_state_bounds"),
]


@pytest.mark.parametrize("module,name", ODD_CASES, ids=[f"odd-{name}" for _, name in ODD_CASES])
def test_more_stages_on_dirty_tables(spark, module, name):
    # The odd tables repeat rows and keys and carry nulls everywhere.
    root = odd_root()
    assert_same_rows(getattr(module, name)(spark, root), duckdb_frame(root, module.REFERENCE_SQL[name]))
