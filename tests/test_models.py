"""Quantile forecasters: exact optima on tiny inputs, coverage and loss on planted signals."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

Q = 0.95


def pinball(r, q=Q):
    return float(np.sum(np.where(r >= 0, q * r, (q - 1) * r)))


def exact_minimum(x, y, q=Q):
    """Brute force: an optimum of linear quantile regression interpolates p points."""
    design = np.column_stack([np.ones(len(y)), x])
    p = design.shape[1]
    best = np.inf
    for rows in itertools.combinations(range(len(y)), p):
        a = design[list(rows)]
        if abs(np.linalg.det(a)) < 1e-9:
            continue
        beta = np.linalg.solve(a, y[list(rows)])
        best = min(best, pinball(y - design @ beta, q))
    return best


def table(spark, pool, x, y, split=None):
    names = [f"f{j}" for j in range(x.shape[1])]
    rows = [(pool, i, *map(float, x[i]), float(y[i]), (split[i] if split is not None else "train"))
            for i in range(len(y))]
    schema = ", ".join(["gpu_type string", "t int", *(f"{n} double" for n in names), "target double", "split string"])
    df = spark.createDataFrame(rows, schema).withColumn("datetime", F.timestamp_seconds(F.col("t") * 1800))
    return df, names


def _step_signal(n=600, seed=11):
    rng = np.random.default_rng(seed)
    x = rng.uniform(0, 1, size=(n, 8))
    y = np.where(x[:, 0] > 0.5, 10.0, 2.0) + rng.normal(scale=0.5, size=n)
    split = np.where(np.arange(n) < int(0.8 * n), "train", "test")
    return x, y, split


def _features():
    from fleetcast.operators.cost import FEATURES

    return FEATURES


def dual_lower_bound(design, y, beta, q=Q):
    """A feasible point of the dual (X'd = 0, q - 1 <= d <= q) gives a lower bound y'd on the minimum.

    Signs come from the fit's residuals; the p smallest residuals form the
    basis whose duals are solved for. If they are in range, the bound is valid.
    """
    r = y - design @ beta
    p = design.shape[1]
    basis = np.argsort(np.abs(r))[:p]
    d = np.where(r > 0, q, q - 1.0)
    d[basis] = 0.0
    sol = np.linalg.lstsq(design[basis].T, -design.T @ d, rcond=None)[0]
    if not (np.all(sol >= q - 1 - 1e-9) and np.all(sol <= q + 1e-9)
            and np.allclose(design[basis].T @ sol, -design.T @ d, atol=1e-6)):
        return -np.inf
    d[basis] = sol
    return float(y @ d)


def test_linear_fits_on_the_trace_are_within_one_percent_of_the_minimum(spark):
    from fleetcast.operators.cost import FEATURES
    from fleetcast.plans import backtest
    from helpers import data_root

    root = data_root("sf0.01")
    run = backtest.backtest(spark, root)
    fits = {f["gpu_type"]: f for f in run.linear_fits}
    train = run.standardized.where("split = 'train'").toPandas()
    assert set(fits) == set(train.gpu_type)
    for pool, rows in train.groupby("gpu_type"):
        design = np.column_stack([np.ones(len(rows)), rows[FEATURES].to_numpy(float)])
        y = rows["target"].to_numpy(float)
        beta = np.array([fits[pool]["intercept"], *fits[pool]["coefficients"]])
        loss = pinball(y - design @ beta)
        assert loss == pytest.approx(fits[pool]["train_loss"], rel=1e-9)
        bound = dual_lower_bound(design, y, beta)
        assert bound <= loss + 1e-6
        assert loss <= bound * 1.01, (pool, loss, bound)
        assert 0.9 <= float(np.mean(y <= design @ beta + 1e-9)) <= 1.0
