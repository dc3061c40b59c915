"""Streaming jobs: after arrivals in several batches and a restart, results equal the batch jobs."""

import os

from pyspark.sql import functions as F

from fleetcast.operators.intervals import queue_events, usage_events
from fleetcast.operators.levels import pool_bin_stats
from fleetcast.plans import features, landing
from fleetcast.session import scratch_path
from fleetcast.sources.trace_tables import LANDED_NAMES, clean, read_trace, schema_of
from fleetcast.streaming import archive_ingest, feature_refresh, pool_levels, queue_depth, worker_join
from fleetcast.streaming.bin_state import IncrementalBinStats
from helpers import assert_same_rows, data_root, epoch_timestamps

PARTS = 4


def deliver(spark, root, table, folder, parts):
    """Append the rows of ``table`` whose hash bucket is in ``parts`` as new files in ``folder``."""
    df = spark.read.parquet(f"{root}/{LANDED_NAMES[table]}.parquet")
    bucket = F.pmod(F.xxhash64(*df.columns), F.lit(PARTS))
    parts = list(parts)
    if not parts:
        # The folder must exist before the stream starts.
        df.limit(0).write.mode("append").parquet(folder)
    for part in parts:
        df.where(bucket == part).coalesce(1).write.mode("append").parquet(folder)


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_worker_sensor_join_survives_restart(spark):
    root, base = data_root("sf0.001"), scratch_path(spark, "t-join")
    tasks = features.task_submit_times(spark, root)
    inst, sens = f"{base}/inst", f"{base}/sens"
    for half in ([0, 1], [2, 3]):
        deliver(spark, root, "instance_table", inst, half)
        # Sensor rows arrive a half behind their workers.
        deliver(spark, root, "sensor_table", sens, [p - 2 for p in half] if half[0] else [])
        run(worker_join.start_worker_sensor_join(spark, inst, sens, tasks, f"{base}/out", f"{base}/ckpt",
                                                 max_files_per_trigger=1))
    deliver(spark, root, "sensor_table", sens, [2, 3])
    run(worker_join.start_worker_sensor_join(spark, inst, sens, tasks, f"{base}/out", f"{base}/ckpt"))
    expected = features.gpu_worker_intervals(spark, root)
    assert_same_rows(worker_join.read_joined(spark, f"{base}/out"), expected.toPandas())


def test_pool_levels_update_later_bins(spark):
    root, base = data_root("sf0.001"), scratch_path(spark, "t-levels")
    tasks = features.task_submit_times(spark, root)
    inst, sens = f"{base}/inst", f"{base}/sens"
    for half in ([0, 1], [2, 3]):
        deliver(spark, root, "instance_table", inst, half)
        deliver(spark, root, "sensor_table", sens, half)
        run(pool_levels.start_pool_levels(spark, inst, sens, tasks, f"{base}/state", f"{base}/ckpt",
                                          max_files_per_trigger=1))
    p = features.pipeline(spark, root, materialize=False)
    expected = pool_bin_stats(usage_events(p.workers)).select(*pool_levels.USAGE_COLUMNS)
    assert_same_rows(pool_levels.current_pool_levels(spark, f"{base}/state"), expected.toPandas())


def test_queue_depth_takes_late_job_rows(spark):
    root, base = data_root("sf0.001"), scratch_path(spark, "t-queue")
    tasks, jobs = f"{base}/tasks", f"{base}/jobs"
    # All tasks first; their jobs arrive afterwards in two deliveries.
    deliver(spark, root, "task_table", tasks, range(PARTS))
    for half in ([], [0, 1], [2, 3]):
        deliver(spark, root, "job_table", jobs, half)
        run(queue_depth.start_queue_depth(spark, tasks, jobs, f"{base}/state", f"{base}/ckpt",
                                          max_files_per_trigger=1))
    p = features.pipeline(spark, root, materialize=False)
    expected = pool_bin_stats(queue_events(p.queue).where(F.col("time").isNotNull())).select(
        "gpu_type", "bin_start", "queue_mean", F.col("n_events").alias("n_queue_events"))
    assert_same_rows(queue_depth.current_queue_depth(spark, f"{base}/state"), expected.toPandas())


def test_archive_ingest_once_per_path(spark):
    root, base = data_root("sf0.01"), scratch_path(spark, "t-archives")
    local = base.replace("file:", "", 1)
    rows = landing.read_archives(spark, root).collect()
    for batch in (rows[: len(rows) // 2], rows[len(rows) // 2:]):
        for r in batch:
            path = os.path.join(local, "in", r.path)
            os.makedirs(os.path.dirname(path), exist_ok=True)
            with open(path, "wb") as handle:
                handle.write(r.content)
        files = archive_ingest.archive_files(spark, f"{base}/in", max_files_per_trigger=2)
        run(archive_ingest.start_archive_ingest(files, f"{base}/out", f"{base}/ckpt"))
    got = archive_ingest.ingest_report(spark, f"{base}/out")
    assert_same_rows(got, landing.archive_landing(spark, root).toPandas())
    jobs = archive_ingest.stores(spark, f"{base}/out")["job_table"].read().count()
    assert jobs == landing.parse_job_lines(spark, root).count()


def test_feature_refresh_equals_a_full_build(spark):
    root, base = data_root("sf0.001"), scratch_path(spark, "t-refresh")
    folders = {t: f"{base}/in/{t}" for t in LANDED_NAMES}
    for half in ([0, 1], [2, 3]):
        for table, folder in folders.items():
            deliver(spark, root, table, folder, half)
        run(feature_refresh.start_feature_refresh(spark, folders, f"{base}/state", f"{base}/ckpt"))
    got = feature_refresh.stored_feature_table(spark, f"{base}/state")
    expected = epoch_timestamps(features.feature_table_build(spark, root)).toPandas()
    assert_same_rows(got, expected)
    # A second row of a job counts its queued tasks and its workers again.
    deliver(spark, root, "job_table", folders["job_table"], [0])
    run(feature_refresh.start_feature_refresh(spark, folders, f"{base}/state", f"{base}/ckpt"))
    tables = read_trace(spark, root)
    repeated = clean(spark.read.schema(schema_of("job_table")).parquet(folders["job_table"]), "job_table")
    assert repeated.count() > tables.jobs.count()
    again = features.FeaturePipeline(tables._replace(jobs=repeated)).features
    assert_same_rows(feature_refresh.stored_feature_table(spark, f"{base}/state"), epoch_timestamps(again).toPandas())


def test_a_pool_with_an_empty_name_is_kept(spark):
    base = scratch_path(spark, "t-empty-name")
    schema = "gpu_type string, time double, kind string, d_util double, d_plan double, d_queue double"
    state = IncrementalBinStats(spark, base)
    for batch, kind, sign in ((0, "start", 1.0), (1, "end", -1.0)):
        event = (10.0 + batch, kind, 100.0 * sign, 100.0 * sign, None)
        state.apply(spark.createDataFrame([("", *event), ("T4", *event)], schema), batch)
    assert sorted((r.gpu_type, r.util_max, r.n_events) for r in state.stats().collect()) == [("", 1.0, 2), ("T4", 1.0, 2)]


def test_a_batch_of_events_adds_one_file_per_pool_and_day(spark):
    # Made-up events: two per second, one of which is taken back.
    rows = [("T4", float(t), "start", 1.0, 1.0, None, w) for t in range(0, 3 * 86400, 600) for w in (1, 1, -1)]
    rows.append(("T4", 9e5, "start", 1.0, 1.0, None, 1))
    rows.append(("T4", 9e5, "start", 1.0, 1.0, None, -1))
    events = spark.createDataFrame(rows, "gpu_type string, time double, kind string, d_util double, d_plan double, d_queue double, w long")
    engine = IncrementalBinStats(spark, scratch_path(spark, "t-files"))
    engine.apply(events.repartition(8), 0)
    stored = engine.events.read()
    assert len(stored.inputFiles()) == 3
    assert stored.agg(F.count("w"), F.sum("w")).first()[:] == (432, 432)
    assert engine.stats().count() == 144


def test_feature_refresh_stores_only_columns_it_uses(spark):
    root, base = data_root("sf0.001"), scratch_path(spark, "t-columns")
    folders = {t: f"{base}/in/{t}" for t in LANDED_NAMES}
    for table, folder in folders.items():
        deliver(spark, root, table, folder, [0])
    run(feature_refresh.start_feature_refresh(spark, folders, f"{base}/state", f"{base}/ckpt"))
    stored = spark.read.parquet(f"{base}/state/raw/sensor_table")
    assert set(stored.columns) - {"batch", "attempt"} == {"worker_name", "gpu_wrk_util"}
