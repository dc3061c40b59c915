"""Waits for GPUs, against reference SQL in ``test_usage`` and against cases worked out by hand here."""

import pytest

from fleetcast.operators import queueing
from fleetcast.plans.features import pipeline

RUNS = "gpu_type string, begins long, ends long, held long"
TASKS = "job_name string, task_name string, gpu_type string, need long, submitted long, begun long"


def test_only_waits_with_enough_free_gpus_are_avoidable(spark):
    # Made-up pool of 4 GPUs: 3 are held from 100 s to 200 s, and 2 from 200 s (back to back) to 300 s.
    runs = spark.createDataFrame([("T4", 10_000, 20_000, 30_000), ("T4", 20_000, 30_000, 20_000)], RUNS)
    capacity = spark.createDataFrame([("T4", 40_000)], "gpu_type string, capacity long")
    cases = {
        "one": (10_000, 5_000, 25_000, 200.0, 200.0), "two": (20_000, 5_000, 25_000, 200.0, 100.0), "four": (40_000, 5_000, None, 250.0, 50.0),
        "five": (50_000, 5_000, 25_000, 200.0, 0.0), "early": (10_000, 5_000, 4_000, 0.0, 0.0), "later": (40_000, 29_000, 90_000, 610.0, 600.0),
    }
    tasks = spark.createDataFrame([(name, "t", "T4", need, at, begun) for name, (need, at, begun, *_) in cases.items()] + [("none", "t", "gone", 1, 0, 100)], TASKS)
    got = {r.job_name: (r.wait_seconds, r.avoidable_seconds) for r in queueing.avoidable_queue_wait(tasks, runs, capacity).collect()}
    assert got == {name: case[3:] for name, case in cases.items()} | {"none": (1.0, 0.0)}


def test_work_moves_on_when_a_pool_is_too_small(spark):
    hour = 360_000
    # Made-up pool of 2 GPUs, both held for an hour, and again for half an hour after an idle one.
    runs = spark.createDataFrame([("T4", 0, hour, 20_000), ("T4", 2 * hour, 2 * hour + hour // 2, 20_000), ("bare", 0, 10, 10_000)], RUNS)
    capacity = spark.createDataFrame([("T4", 20_000)], "gpu_type string, capacity long")
    got = {(r.gpu_type, r.percent): tuple(r)[2:] for r in queueing.pool_shrink_replay(runs, capacity).collect()}
    assert len(got) == 20
    assert got["T4", 100] == (2.0, 0, 0, 0.0, 0.0)
    assert got["T4", 50] == (1.0, 4, 3, 1.0, 0.5)
    assert got["bare", 100][:3] == (0.0, 1, 1)


def test_a_queue_is_known_but_not_its_future(spark):
    # Made-up tasks: "b" is submitted with "a" and does not see it; "c" sees "a" still waiting and "b" started at that moment.
    tasks = spark.createDataFrame([("a", "t", "T4", 100, 10, None), ("b", "t", "T4", 200, 10, 30), ("c", "t", "T4", 400, 30, 20)], TASKS)
    runs = spark.createDataFrame([("T4", 10, 30, 50), ("T4", 30, 40, 7)], RUNS)
    unfinished = spark.createDataFrame([("T4", 20, None, 500)], RUNS)
    capacity = spark.createDataFrame([("T4", 1000)], "gpu_type string, capacity long")
    got = {r.job_name: (r.free, r.queued, r.fits) for r in queueing.states_at_submission(tasks, runs, unfinished, capacity).collect()}
    assert got == {"a": (950, 0, True), "b": (950, 0, True), "c": (993, 100, False)}


def test_tasks_still_waiting_lengthen_the_forecast(spark):
    # Made-up waits: of 100 tasks, half started after 1 to 50 s; the others still wait after 60 s.
    waits = spark.createDataFrame([("x", float(i), True) for i in range(1, 51)] + [("x", 60.0, False)] * 50 + [("y", float(i), True) for i in range(1, 101)], "pool string, waited double, ended boolean")
    got = {r.pool: r.forecast for r in queueing.wait_quantiles(waits, ["pool"], 0.95).collect()}
    assert got == {"x": 60.0, "y": 95.0}
