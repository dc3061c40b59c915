"""Approximate percentiles stay within the allowed rank error of the exact sorted values."""

import numpy as np
import pytest

from fleetcast.plans import features, saturation
from helpers import data_root


def within_rank_error(values, v, p, tol=0.01):
    values = np.sort(np.asarray(values, dtype=float))
    n = len(values)
    ranks = np.nonzero(values == v)[0] + 1
    return len(ranks) > 0 and np.min(np.abs(ranks / n - p)) <= tol


@pytest.mark.parametrize("query,source,column", [
    ("approx_worker_util_percentiles", "gpu_worker_intervals", "util"),
    ("approx_level_percentiles", "pool_running_levels", "gpu_util"),
])
def test_percentiles_within_rank_error(spark, query, source, column):
    root = data_root("sf0.01")
    values = {}
    for r in getattr(features, source)(spark, root).select("gpu_type", column).collect():
        if r[column] is not None:
            values.setdefault(r.gpu_type, []).append(r[column])
    rows = getattr(saturation, query)(spark, root).collect()
    assert {r.gpu_type for r in rows} == set(values)
    for r in rows:
        assert r.n == len(values[r.gpu_type])
        if query == "approx_level_percentiles":
            assert r.max_level == max(values[r.gpu_type])
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert within_rank_error(values[r.gpu_type], v, p), (r.gpu_type, p, v)
