"""Hand-computed cases for the event scan, panel, trims, split, cost and diagnostics."""

import math

import pytest
from pyspark.sql import functions as F

from fleetcast.functions.calendar import day_of_week, hour_cos, hour_sin
from fleetcast.operators import cost, diagnostics, intervals, levels, panel, steady_state
from fleetcast.plans.features import FeaturePipeline
from fleetcast.sources.trace_tables import TABLE_COLUMNS, TraceTables, clean, schema_of


def frame(spark, table, rows):
    names = [n for n, _ in TABLE_COLUMNS[table]]
    return clean(spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema_of(table)), table)


def trace(spark, jobs=(), tasks=(), instances=(), sensors=(), machines=()):
    return TraceTables(
        frame(spark, "job_table", jobs), frame(spark, "task_table", tasks),
        frame(spark, "instance_table", instances), frame(spark, "sensor_table", sensors),
        frame(spark, "machine_spec", machines),
    )


def hand_trace(spark):
    """A made-up trace small enough to follow by hand; every task is named t."""
    jobs = [dict(job_name="j1", start_time=0.0), dict(job_name="j2", start_time=600.0),
            dict(job_name="j3", start_time=100.0), dict(job_name="j4", start_time=1900.0)]
    tasks = [
        dict(job_name="j1", task_name="t", start_time=300.0, plan_gpu=100.0, gpu_type="T4"),
        dict(job_name="j2", task_name="t", start_time=900.0, plan_gpu=50.0, gpu_type="T4"),
        dict(job_name="j3", task_name="t", start_time=2000.0, plan_gpu=200.0, gpu_type="V100"),
        dict(job_name="j4", task_name="t", start_time=None, plan_gpu=300.0, gpu_type="V100"),
        dict(job_name="j5", task_name="t", start_time=50.0, plan_gpu=None, gpu_type=None),
    ]
    instances = [
        dict(job_name="j1", task_name="t", worker_name="w1", start_time=300.0, end_time=5700.0),
        dict(job_name="j1", task_name="t", worker_name="w6", start_time=310.0, end_time=None),
        dict(job_name="j2", task_name="t", worker_name="w2", start_time=900.0, end_time=5500.0),
        dict(job_name="j2", task_name="t", worker_name="w7", start_time=910.0, end_time=1400.0),
        dict(job_name="j3", task_name="t", worker_name="w3", start_time=2000.0, end_time=4000.0),
        dict(job_name="j5", task_name="t", worker_name="w5", start_time=50.0, end_time=1000.0),
    ]
    sensors = [dict(job_name=j, task_name="t", worker_name=w, gpu_wrk_util=u)
               for j, w, u in [("j1", "w1", 80.0), ("j1", "w6", 10.0), ("j2", "w2", 40.0), ("j3", "w3", 150.0),
                               ("j5", "w5", 20.0)]]
    return trace(spark, jobs, tasks, instances, sensors)


def test_hand_trace_panel(spark):
    p = FeaturePipeline(hand_trace(spark), materialize=False)
    got = {(r.gpu_type, r.bin_start): (r.util_mean, r.util_max, r.plan_mean, r.queue_mean, r.queue_trend)
           for r in p.dense_panel.collect()}
    expected = {
        ("MISC", 0): (0.1, 0.2, 0.0, 0.0, 0.0),
        ("T4", 0): (1.0, 1.2, 1.25, 0.375, 0.0),
        ("T4", 1800): (1.0, 1.2, 1.25, 0.375, 0.0),
        ("T4", 3600): (1.0, 1.2, 1.25, 0.375, 0.0),
        ("T4", 5400): (0.4, 0.8, 0.5, 0.375, 0.0),
        ("V100", 0): (0.0, 0.0, 0.0, 2.0, 0.0),
        ("V100", 1800): (1.5, 1.5, 2.0, 4.0, 2.0),
        ("V100", 3600): (0.0, 0.0, 0.0, 4.0, 0.0),
    }
    assert set(got) == set(expected)
    for key, values in expected.items():
        assert got[key] == pytest.approx(values, abs=1e-12), key


def test_a_job_with_two_rows_counts_its_workers_twice(spark):
    tables = hand_trace(spark)
    doubled = tables._replace(jobs=tables.jobs.unionByName(tables.jobs.where("job_name = 'j3'")))

    def workers(t):
        return sorted(r.worker_name for r in FeaturePipeline(t, materialize=False).workers.collect())

    # Workers w5 (job j5 has no row) and w3 (job j3) each match one task.
    assert workers(tables) == ["w1", "w2", "w3", "w5"]
    assert workers(doubled) == ["w1", "w2", "w3", "w3", "w5"]


def test_closed_intervals_return_to_zero(spark):
    p = FeaturePipeline(hand_trace(spark), materialize=False)
    last = p.running_levels.where(F.col("gpu_util").isNotNull()).groupBy("gpu_type").agg(
        F.max_by("gpu_util", "seq").alias("last")
    ).collect()
    assert {r.gpu_type: r.last for r in last} == {"MISC": 0.0, "T4": 0.0, "V100": 0.0}


def _events(spark, rows):
    schema = "gpu_type string, time double, source string, kind string, d_util double, d_plan double, d_queue double"
    return spark.createDataFrame(rows, schema)


def test_back_to_back_jobs_do_not_inflate_the_peak(spark):
    ev = _events(spark, [("T4", 0.0, "usage", "start", 100.0, 100.0, None),
                         ("T4", 600.0, "usage", "end", -100.0, -100.0, None),
                         ("T4", 600.0, "usage", "start", 100.0, 100.0, None),
                         ("T4", 1200.0, "usage", "end", -100.0, -100.0, None)])
    lv = [r.gpu_util for r in levels.pool_running_levels(ev).orderBy("seq").collect()]
    assert lv == [1.0, 0.0, 1.0, 0.0]
    (row,) = levels.pool_bin_stats(ev).collect()
    assert (row.util_max, row.util_mean) == (1.0, 0.5)


def test_bins_are_half_open(spark):
    ev = _events(spark, [("T4", 1799.0, "usage", "start", 10.0, 10.0, None),
                         ("T4", 1800.0, "usage", "end", -10.0, -10.0, None)])
    assert sorted(r.bin_start for r in levels.pool_bin_stats(ev).collect()) == [0, 1800]


def test_identical_events_share_a_tie_group(spark):
    # Many identical starts at one instant: levels rise one by one.
    ev = _events(spark, [("V100", 5.0, "usage", "start", 50.0, 100.0, None)] * 6
                 + [("V100", 10.0, "usage", "end", -50.0, -100.0, None)] * 6)
    stats = levels.pool_bin_stats(ev).collect()[0]
    assert stats.util_max == 3.0
    assert stats.util_mean == pytest.approx((0.5 + 1 + 1.5 + 2 + 2.5 + 3 + 2.5 + 2 + 1.5 + 1 + 0.5 + 0) / 12)
    seqs = sorted(r.seq for r in levels.pool_running_levels(ev).collect())
    assert seqs == list(range(1, 13))
    # Large tie groups are expanded in chunks; the result does not change.
    plain = sorted((r.seq, r.gpu_util, r.gpu_plan) for r in levels.pool_running_levels(ev).collect())
    chunked = sorted((r.seq, r.gpu_util, r.gpu_plan) for r in levels.pool_running_levels(ev, chunk=4).collect())
    assert chunked == plain


def test_events_spread_over_many_seconds_of_one_bin(spark):
    # A burst of distinct events within one half hour; levels must run across its seconds.
    rows = [("V100", float(s), "usage", "start", 10.0 + s, 100.0, None) for s in range(0, 1800, 7)]
    rows += [("V100", float(s) + 1800, "usage", "end", -(10.0 + s), -100.0, None) for s in range(0, 1800, 7)]
    ev = _events(spark, rows)
    lv = sorted((r.seq, r.gpu_util) for r in levels.pool_running_levels(ev).collect())
    running, expected = 0, []
    for s in range(0, 1800, 7):
        running += (1000 + 100 * s)
        expected.append(running / 10000)
    assert [u for _, u in lv[: len(expected)]] == pytest.approx(expected)
    (first,) = [r for r in levels.pool_bin_stats(ev).collect() if r.bin_start == 0]
    assert first.util_max == pytest.approx(expected[-1])
    assert first.util_mean == pytest.approx(sum(expected) / len(expected))


def test_lead_and_lag_are_exact_shifts(spark):
    stats = spark.createDataFrame(
        [("P", 0, 1.0), ("P", 86400, 2.0), ("P", 90000, 3.0)], "gpu_type string, bin_start bigint, util_max double"
    ).select("gpu_type", "bin_start", *(F.lit(0.0).alias(c) for c in ("util_mean", "plan_mean", "queue_mean")),
             "util_max")
    ll = panel.peak_lead_lag(panel.pool_dense_panel(stats))
    rows = {r.bin_start: (r.target_util_max_24h, r.lag_util_max_24h) for r in ll.collect()}
    # The dense panel forward-fills 1.0 into 1800..84600, so 3600 exists.
    assert rows[0] == (2.0, None)
    assert rows[3600] == (3.0, None)
    assert rows[86400] == (None, 1.0)
    assert rows[90000] == (None, 1.0)


def test_calendar_of_epoch_zero(spark):
    (r,) = spark.range(1).select(
        hour_sin(F.lit(0)).alias("s"), hour_cos(F.lit(0)).alias("c"), day_of_week(F.lit(0)).alias("d")
    ).collect()
    assert r.d == 3
    assert r.s == pytest.approx(math.sqrt(3) / 2)
    assert r.c == pytest.approx(-0.5)


@pytest.mark.parametrize("loads,kept", [([10, 75, 80, 20], [2, 3]), ([10, 20], [0, 1])])
def test_warmup_trim(spark, loads, kept):
    capacity = spark.createDataFrame([(1000.0, 1)], "total_capacity double, machines bigint")
    load = spark.createDataFrame([(i * 1800, float(v), 1) for i, v in enumerate(loads)],
                                 "bin_start bigint, load double, pools int")
    (b,) = steady_state.steady_state_bounds(capacity, load, warmdown_seconds=0).collect()
    first = b.first_steady if b.warmup_reached else 0
    assert [i for i in range(len(loads)) if i * 1800 >= first] == kept


@pytest.mark.parametrize("n,train", [(11, 8), (1, 0), (10, 8)])
def test_chronological_split(spark, n, train):
    rows = spark.range(n).select(
        F.lit("P").alias("gpu_type"), F.timestamp_seconds(F.col("id") * 1800).alias("datetime"),
        *(F.lit(0.0).alias(c) for c in cost.FEATURES if c != "day_of_week"), F.lit(0).alias("day_of_week"),
        F.lit(1.0).alias("target_util_max_24h"),
    )
    split = cost.train_test_split(rows)
    counts = {r.split: r["count"] for r in split.groupBy("split").count().collect()}
    assert counts.get("train", 0) == train and counts.get("test", 0) == n - train
    last_train = split.where("split = 'train'").agg(F.max("datetime")).collect()[0][0]
    first_test = split.where("split = 'test'").agg(F.min("datetime")).collect()[0][0]
    assert last_train is None or last_train < first_test


def test_forecast_cost(spark):
    prices = cost.price_table(spark, {"P": 2.0, "EMPTY": 1.0})
    scored = spark.createDataFrame([("P", 10.0, 12.0), ("P", 10.0, 9.0), ("P", 10.0, 10.0)],
                                   "gpu_type string, actual double, forecast double")
    rows = {r.gpu_type: r for r in cost.forecast_cost(scored, prices).collect()}
    assert (rows["P"].waste, rows["P"].shortage, rows["P"].n_test, rows["P"].status) == (2.0, 1.0, 3, "ok")
    assert rows["P"].cost == pytest.approx(42.0)
    assert rows["EMPTY"].status == "no_rows" and rows["EMPTY"].cost is None and rows["EMPTY"].n_test == 0
    assert cost.shortage_penalty(0.95) == 19.0


def test_missing_forecast_is_not_free(spark):
    prices = cost.price_table(spark, {"P": 1.0})
    scored = spark.createDataFrame([("P", 10.0, None), ("P", 10.0, 9.0)], "gpu_type string, actual double, forecast double")
    (row,) = cost.forecast_cost(scored, prices).collect()
    assert row.cost is None and row.waste is None


def test_fleet_total_takes_cheaper_model(spark):
    prices = cost.price_table(spark, {"A": 1.0, "B": 1.0, "C": 1.0})
    costs = spark.createDataFrame(
        [("A", "linear", "ok", 42.0), ("A", "boosted", "ok", 30.0), ("B", "linear", "ok", 5.0),
         ("B", "boosted", "ok", 9.0), ("C", None, "no_rows", None)],
        "gpu_type string, model string, status string, cost double",
    )
    (row,) = cost.cheapest_total(costs, prices).collect()
    assert (row.total_cost, row.pools_costed, row.skipped_pools) == (35.0, 2, ["C"])


def test_autocorrelation_small_series(spark):
    rows = spark.createDataFrame([("P", i, float(v)) for i, v in enumerate([1, 2, 3, 4])],
                                 "gpu_type string, t int, util_max double").select(
        "gpu_type", F.timestamp_seconds(F.col("t") * 1800).alias("datetime"), "util_max")
    got = [r.autocorr for r in diagnostics.peak_autocorrelation(rows).orderBy("lag").collect()]
    assert got == pytest.approx([0.25, -0.3, -0.45, 0.0])


def test_density_skips_constant_pools(spark):
    values = spark.createDataFrame([("C", 5.0)] * 4 + [("V", 1.0), ("V", 2.0), ("V", 4.0)], "gpu_type string, v double")
    dens = diagnostics.gaussian_density(values).collect()
    assert {r.gpu_type for r in dens} == {"V"} and len(dens) == 200
    # The grid spans [min - 3h, max + 3h] and the density integrates to about 1.
    xs = sorted((r.x, r.density) for r in dens)
    step = xs[1][0] - xs[0][0]
    assert sum(d for _, d in xs) * step == pytest.approx(1.0, abs=0.01)


def test_box_stats(spark):
    values = spark.createDataFrame([("P", float(v)) for v in [1, 2, 3, 4, 100]], "gpu_type string, v double")
    (r,) = diagnostics.box_stats(values).collect()
    assert (r.q1, r.median, r.q3, r.whisker_low, r.whisker_high, r.outliers) == (2.0, 3.0, 4.0, 1.0, 4.0, 1)


def test_saturation_of_zero_capacity_is_null(spark):
    feats = spark.createDataFrame([("Z", 0, 1.0, 2.0, 3.0), ("NONE", 0, 1.0, 2.0, 3.0)],
                                  "gpu_type string, t int, util_mean double, util_max double, plan_mean double") \
        .select("gpu_type", F.timestamp_seconds("t").alias("datetime"), "util_mean", "util_max", "plan_mean")
    machines = frame(spark, "machine_spec", [dict(machine="m", gpu_type="Z", cap_gpu=0.0)])
    sat = diagnostics.pool_saturation_panel(feats, steady_state.capacity_inventory(machines))
    assert all(r.util_max_pct is None for r in sat.collect())


def test_queue_ignores_instance_count_and_keeps_never_started_tasks(spark):
    t = hand_trace(spark)
    q = intervals.queue_intervals(intervals.task_submit_times(t.tasks, t.jobs))
    never = [r for r in q.collect() if r.job_name == "j4"]
    assert len(never) == 1 and never[0].start_time is None and never[0].demand == 300.0
