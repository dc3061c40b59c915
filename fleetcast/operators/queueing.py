"""Why GPU tasks wait: waits with enough free GPUs, smaller pools replayed, and forecasts of the wait.

A pool's free GPUs are those of its machines less those that its running workers reserve. A
worker holds its task's request from its start up to, but not at, its end. Times and GPUs are whole
hundredths, so sums are exact. Repeated rows of a worker, task, job or machine are copies and count once.

Levels at a moment come from running sums over a pool's changes, taken within each hour and put
together from one row per hour, so that a pool with most of the work is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetcast.functions.columns import cents, nan_to_null, pool_or_default
from fleetcast.operators.usage import step_levels
from fleetcast.sqltext import nn

# Hundredths of a percent per GPU; hundredths of a second per hour and half hour.
_PER_GPU, _HOUR, _HALF_HOUR = 10_000, 360_000, 180_000


def pool_capacity_units(machines: DataFrame) -> DataFrame:
    """Summed GPUs per pool, in hundredths of a percent: gpu_type, capacity."""
    single = machines.select("machine", pool_or_default("gpu_type").alias("gpu_type"), nan_to_null("cap_gpu").alias("cap_gpu")).dropDuplicates(["machine"])
    return single.groupBy("gpu_type").agg(F.coalesce(F.sum(F.round(F.col("cap_gpu") * _PER_GPU).cast("bigint")), F.lit(0)).alias("capacity"))


def submitted_gpu_tasks(tasks: DataFrame, jobs: DataFrame) -> DataFrame:
    """GPU tasks whose job has a submit time: names, gpu_type, need (hundredths of a percent), submitted, begun (hundredths of a second)."""
    plans = tasks.select("job_name", "task_name", pool_or_default("gpu_type").alias("gpu_type"), nan_to_null("plan_gpu").alias("plan_gpu"), nan_to_null("start_time").alias("start_time"))
    submits = jobs.select("job_name", nan_to_null("start_time").alias("submit_time")).dropDuplicates(["job_name"]).where("submit_time IS NOT NULL")
    return plans.where("plan_gpu > 0").dropDuplicates(["job_name", "task_name"]).join(submits, "job_name").select(
        "job_name", "task_name", "gpu_type", cents("plan_gpu").alias("need"), cents("submit_time").alias("submitted"), cents("start_time").alias("begun"))


def running_sums(rows: DataFrame, keys: list[str], measures: list[str], width: int = _HOUR) -> DataFrame:
    """All ``rows``, each with the sums of its key's ``measures`` up to and including its moment ``at``, in place of the measures."""
    rows = rows.withColumn("chunk", F.floor(F.col("at") / width))
    earlier = Window.partitionBy(*keys).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = rows.groupBy(*keys, "chunk").agg(*(F.sum(m).alias(m) for m in measures)).select(
        *keys, "chunk", *(F.coalesce(F.sum(m).over(earlier), F.lit(0)).alias(f"{m}_before") for m in measures))
    within = Window.partitionBy(*keys, "chunk").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    summed = rows.withColumns({m: F.sum(m).over(within) for m in measures}).join(chunks, [*keys, "chunk"])
    return summed.withColumns({m: F.col(m) + F.col(f"{m}_before") for m in measures}).drop("chunk", *(f"{m}_before" for m in measures))


def _changes(runs: DataFrame) -> DataFrame:
    """What workers take (positive) and give back at each moment: gpu_type, at, change."""
    change = lambda at, sign: F.struct(F.col(at).alias("at"), (F.lit(sign) * F.col("held")).alias("change"))
    return runs.select("gpu_type", F.inline(F.array(change("begins", 1), change("ends", -1)))).groupBy("gpu_type", "at").agg(F.sum("change").alias("change")).where("change <> 0")


def avoidable_queue_wait(tasks: DataFrame, runs: DataFrame, capacity: DataFrame) -> DataFrame:
    """Per task: how long it queued, and for how much of that its pool had enough free GPUs.

    ``tasks`` comes from :func:`submitted_gpu_tasks`, ``runs`` from ``usage.pool_reservations``. A task that never
    started waits until the last worker ends.

    For every size of request in a pool, only the moments count at which that many GPUs become free or
    stop being so. Their running sums give the time with enough free GPUs up to any moment, and a task's
    figure is the difference between the end and the start of its wait. No task meets the moments between.
    """
    last = runs.select(F.max("ends")).scalar()
    tasks = tasks.withColumn("until", F.greatest("submitted", F.coalesce("begun", last)))
    sizes = tasks.groupBy("gpu_type").agg(F.collect_set("need").alias("sizes")).join(capacity, "gpu_type", "left").withColumn("capacity", F.coalesce("capacity", F.lit(0)))

    levels = running_sums(_changes(runs).withColumn("held", F.col("change")), ["gpu_type"], ["held"]).join(sizes, "gpu_type")
    levels = levels.withColumn("free", F.col("capacity") - F.col("held")).withColumn("free_before", F.col("free") + F.col("change"))
    crossed = F.filter("sizes", lambda size: (size > F.least("free", "free_before")) & (size <= F.greatest("free", "free_before")))
    turns = levels.select("gpu_type", "at", F.when(F.col("change") < 0, 1).otherwise(-1).cast("bigint").alias("enough"), F.explode(crossed).alias("need"))

    names = ["job_name", "task_name", "submitted", "begun", "until"]
    end = lambda at, sign: F.struct(F.col(at).alias("at"), F.lit(sign).alias("sign"))
    ends = tasks.join(sizes.select("gpu_type", "capacity"), "gpu_type").select(*names, "gpu_type", "need", "capacity", F.inline(F.array(end("submitted", -1), end("until", 1))))
    both = turns.withColumn("since", F.col("enough") * F.col("at")).unionByName(ends.withColumns({"enough": F.lit(0).cast("bigint"), "since": F.lit(0).cast("bigint")}), allowMissingColumns=True)
    upto = running_sums(both, ["gpu_type", "need"], ["enough", "since"]).where("sign IS NOT NULL")
    always = (F.col("capacity") >= F.col("need")).cast("bigint")
    with_enough = F.col("at") * (F.col("enough") + always) - F.col("since")
    return upto.groupBy(*names, "gpu_type", "need").agg(F.sum(F.col("sign") * with_enough).alias("avoidable")).select(
        "job_name", "task_name", "gpu_type", (F.col("need") / F.lit(float(_PER_GPU))).alias("gpus"), F.col("begun").isNotNull().alias("started"),
        ((F.col("until") - F.col("submitted")) / F.lit(100.0)).alias("wait_seconds"), (F.col("avoidable") / F.lit(100.0)).alias("avoidable_seconds"))


def pool_shrink_replay(runs: DataFrame, capacity: DataFrame, percents: tuple[int, ...] = tuple(range(100, 0, -10))) -> DataFrame:
    """Per pool and share of its GPUs: the half hours with work left over, and how much piles up.

    A half hour completes what the GPUs can do in it, and the rest moves on. The backlog is the sum of work
    less capacity so far, above its lowest value so far, so it needs one running sum and one running minimum over a
    pool's half hours. All amounts are whole numbers, so rounding never looks like backlog.
    """
    levels = step_levels(runs, "gpu_type", ["held"])
    touched = F.explode(F.sequence(F.floor(F.col("at") / _HALF_HOUR), F.floor((F.col("until") - 1) / _HALF_HOUR))).alias("bin")
    lasts = F.least(F.col("until"), (F.col("bin") + 1) * _HALF_HOUR) - F.greatest(F.col("at"), F.col("bin") * _HALF_HOUR)
    # Levels follow each other without a gap, so idle half hours have rows too.
    work = levels.select("*", touched).groupBy("gpu_type", "bin").agg(F.sum((F.col("held") * lasts).cast("decimal(28,0)")).cast("decimal(28,0)").alias("work"))
    work = work.join(capacity, "gpu_type", "left").withColumn("capacity", F.coalesce("capacity", F.lit(0))).withColumn("percent", F.explode(F.array(*map(F.lit, percents))))

    pool = Window.partitionBy("gpu_type", "percent").orderBy("bin")
    completed = (F.col("capacity") * F.col("percent") * (_HALF_HOUR // 100)).cast("decimal(28,0)")
    total = work.withColumn("total", F.sum(F.col("work") - completed).over(pool))
    backlog = total.withColumn("backlog", F.col("total") - F.least(F.min("total").over(pool), F.lit(0)))
    # Half hours in a row with backlog follow the same number of half hours without.
    runs_of = backlog.withColumn("clear", F.sum((F.col("backlog") == 0).cast("int")).over(pool)).groupBy("gpu_type", "percent", "capacity", "clear").agg(
        F.count_if(F.col("backlog") > 0).alias("in_a_row"), F.max("backlog").alias("highest"), F.max_by("backlog", "bin").alias("last"))
    hours = lambda c: c.cast("double") / F.lit(float(_PER_GPU * _HOUR))
    return runs_of.groupBy("gpu_type", "percent", "capacity").agg(
        F.sum("in_a_row").alias("backlog_half_hours"), F.max("in_a_row").alias("longest_backlog"),
        hours(F.max("highest")).alias("max_backlog"), hours(F.max_by("last", "clear")).alias("end_backlog"),
    ).select("gpu_type", "percent", (F.col("capacity") * F.col("percent") / F.lit(100.0 * _PER_GPU)).alias("gpus"), "backlog_half_hours", "longest_backlog", "max_backlog", "end_backlog")


def states_at_submission(tasks: DataFrame, runs: DataFrame, unfinished: DataFrame, capacity: DataFrame) -> DataFrame:
    """All ``tasks`` with what was known when each was submitted: free, queued (hundredths of a percent) and ``fits``.

    ``unfinished`` holds workers without an end (gpu_type, begins, held). They aren't part of ``free``, but ``fits``
    counts them: whether the queue and the task find room then must not depend on when, or if, a worker ends later.
    """
    # Moments are doubled, so that a task sees starts and ends of its moment but not the tasks submitted with it.
    zero = F.lit(0).cast("bigint")
    event = lambda at, **measures: F.struct(at.alias("at"), *(measures.get(m, zero).cast("bigint").alias(m) for m in ("reserved", "open", "queued")))
    held, need = F.col("held"), F.col("need")
    waited = F.col("begun").isNull() | (F.col("begun") > F.col("submitted"))
    events = runs.select("gpu_type", F.inline(F.array(event(2 * F.col("begins"), reserved=held), event(2 * F.col("ends"), reserved=-held))))
    events = events.unionByName(unfinished.select("gpu_type", F.inline(F.array(event(2 * F.col("begins"), open=held)))))
    events = events.unionByName(tasks.where(waited).select("gpu_type", F.inline(F.array(event(2 * F.col("submitted") + 1, queued=need), event(2 * F.col("begun"), queued=-need)))).where("at IS NOT NULL"))
    events = events.groupBy("gpu_type", "at").agg(*(F.sum(m).alias(m) for m in ("reserved", "open", "queued")))
    asked = tasks.select("*", F.inline(F.array(event(2 * F.col("submitted")))))
    known = running_sums(asked.unionByName(events, allowMissingColumns=True), ["gpu_type"], ["reserved", "open", "queued"], 2 * _HOUR).where("job_name IS NOT NULL")
    known = known.join(capacity, "gpu_type", "left").withColumn("free", F.coalesce("capacity", F.lit(0)) - F.col("reserved"))
    return known.select(*tasks.columns, "free", "queued", (F.col("free") - F.col("open") - F.col("queued") >= F.col("need")).alias("fits"))


def _steps(seconds: Column) -> Column:
    """Seconds rounded up to two and a half digits or so, to keep the number of different waits small."""
    step = F.pow(F.lit(10.0), F.floor(F.log10(F.greatest(F.abs(seconds), F.lit(1.0)))) - 2)
    return F.ceil(seconds / step) * step


def wait_quantiles(known: DataFrame, by: list[str], quantile: float) -> DataFrame:
    """The ``quantile`` of the wait per group, from ``waited`` seconds and whether the wait had ``ended``.

    Tasks that still wait count as waiting for at least that long (the product-limit estimate), so a
    growing queue isn't mistaken for short waits. Where too many still wait, the longest wait so far is returned.
    """
    counted = known.groupBy(*by, _steps(F.col("waited")).alias("waited")).agg(F.count(F.lit(1)).alias("n"), F.count_if("ended").alias("n_ended"))
    longer = Window.partitionBy(*by).orderBy(F.desc("waited"))
    shorter = Window.partitionBy(*by).orderBy("waited")
    left = counted.withColumn("share", 1 - F.col("n_ended") / F.sum("n").over(longer))
    # A share of nothing ends the curve; its logarithm has to stay a number.
    waiting = left.withColumn("waiting", F.exp(F.sum(F.log(F.greatest("share", F.lit(1e-12)))).over(shorter)))
    return waiting.groupBy(*by).agg(F.coalesce(F.min(F.when(F.col("waiting") <= 1 - quantile + 1e-9, F.col("waited"))), F.max("waited")).alias("forecast"), F.sum("n_ended").alias("n_ended"))


def queue_wait_forecast(states: DataFrame, quantile: float = 0.95, least: int = 100) -> DataFrame:
    """Per task of the last fifth of each pool: the wait that it will most likely not exceed.

    ``states`` comes from :func:`states_at_submission` and is read several times. Waits are learned from the
    pool's earlier tasks, as they stood when the last fifth began: apart for tasks that found room and
    tasks that did not, or together where fewer than ``least`` waits of that kind had ended.
    """
    counts = states.groupBy("gpu_type", F.col("submitted").alias("at")).agg(F.count(F.lit(1)).alias("n"))
    sizes = states.groupBy("gpu_type").agg(F.count(F.lit(1)).alias("n_all"))
    position = F.floor(8 * F.col("n_all") / 10) + 1
    opens = running_sums(counts, ["gpu_type"], ["n"]).join(sizes, "gpu_type").where(F.col("n") >= position).groupBy("gpu_type").agg(F.min("at").alias("opens"))
    split = states.join(opens, "gpu_type")

    ended = F.coalesce(F.col("begun") <= F.col("opens"), F.lit(False))
    past = split.where("submitted < opens").select("gpu_type", "fits", ended.alias("ended"), ((F.when(ended, F.col("begun")).otherwise(F.col("opens")) - F.col("submitted")) / 100).alias("waited"))
    alike = wait_quantiles(past, ["gpu_type", "fits"], quantile).where(F.col("n_ended") >= least).select("gpu_type", "fits", F.col("forecast").alias("of_kind"))
    pools = wait_quantiles(past, ["gpu_type"], quantile).select("gpu_type", F.col("forecast").alias("of_pool"))
    gpus = lambda c: F.col(c) / F.lit(float(_PER_GPU))
    return split.where("submitted >= opens").join(alike, ["gpu_type", "fits"], "left").join(pools, "gpu_type", "left").select(
        "job_name", "task_name", "gpu_type", (F.col("submitted") / 100).alias("submit_time"), gpus("free").alias("free_gpus"), gpus("queued").alias("queued_gpus"),
        ((F.col("begun") - F.col("submitted")) / 100).alias("wait"), F.coalesce("of_kind", "of_pool").cast("double").alias("forecast"))


# Reference statements (DuckDB dialect).

_RESERVED = f"""
tasks AS (SELECT DISTINCT job_name, task_name, coalesce(gpu_type, 'MISC') AS gpu_type, {nn('plan_gpu')} / 100 AS gpus, {nn('start_time')} AS begun FROM trace_tasks WHERE {nn('plan_gpu')} > 0),
workers AS (
  SELECT t.gpu_type, t.gpus, i.s, i.e
  FROM (SELECT DISTINCT worker_name, job_name, task_name, {nn('start_time')} AS s, {nn('end_time')} AS e FROM trace_instances) i
  JOIN tasks t USING (job_name, task_name) WHERE i.e > i.s
),
capacity AS (
  SELECT gpu_type, sum(coalesce(cap_gpu, 0)) AS gpus
  FROM (SELECT DISTINCT machine, coalesce(gpu_type, 'MISC') AS gpu_type, {nn('cap_gpu')} AS cap_gpu FROM machine_specs) GROUP BY gpu_type
)"""

AVOIDABLE_QUEUE_WAIT_SQL = f"""
WITH {_RESERVED},
submitted AS (
  SELECT t.*, j.submit, greatest(j.submit, coalesce(t.begun, (SELECT max(e) FROM workers))) AS until
  FROM tasks t JOIN (SELECT DISTINCT job_name, {nn('start_time')} AS submit FROM trace_jobs) j USING (job_name) WHERE j.submit IS NOT NULL
),
changes AS (
  SELECT gpu_type, moment, sum(g) AS g
  FROM (SELECT gpu_type, s AS moment, gpus AS g FROM workers UNION ALL SELECT gpu_type, e, -gpus FROM workers
        UNION ALL SELECT DISTINCT gpu_type, -1e12, 0 FROM tasks UNION ALL SELECT DISTINCT gpu_type, 1e12, 0 FROM tasks)
  GROUP BY gpu_type, moment
),
levels AS (
  SELECT c.gpu_type, moment, lead(moment) OVER w AS until, round(coalesce(p.gpus, 0) - sum(g) OVER w, 6) AS free
  FROM changes c LEFT JOIN capacity p USING (gpu_type) WINDOW w AS (PARTITION BY c.gpu_type ORDER BY moment)
)
SELECT t.job_name, t.task_name, t.gpu_type, t.gpus, t.begun IS NOT NULL AS started, t.until - t.submit AS wait_seconds,
       coalesce(sum(least(l.until, t.until) - greatest(l.moment, t.submit)) FILTER (WHERE l.moment IS NOT NULL), 0.0) AS avoidable_seconds
FROM submitted t LEFT JOIN levels l ON l.gpu_type = t.gpu_type AND l.moment < t.until AND l.until > t.submit AND l.free >= t.gpus
GROUP BY ALL
"""

POOL_SHRINK_REPLAY_SQL = f"""
WITH RECURSIVE {_RESERVED},
spans AS (SELECT gpu_type, min(floor(s / 1800)) AS a, max(ceil(e / 1800)) - 1 AS b FROM workers GROUP BY gpu_type),
bins AS (SELECT gpu_type, unnest(range(a::BIGINT, b::BIGINT + 1)) AS bin FROM spans),
work AS MATERIALIZED (
  SELECT b.gpu_type, b.bin, row_number() OVER (PARTITION BY b.gpu_type ORDER BY b.bin) AS nth,
         coalesce(sum(w.gpus * (least(w.e, b.bin * 1800 + 1800) - greatest(w.s, b.bin * 1800))), 0) / 3600 AS work
  FROM bins b LEFT JOIN workers w ON w.gpu_type = b.gpu_type AND w.s < b.bin * 1800 + 1800 AND w.e > b.bin * 1800 GROUP BY b.gpu_type, b.bin
),
sizes AS MATERIALIZED (SELECT s.gpu_type, p.percent, coalesce(c.gpus, 0) * p.percent / 100 AS gpus FROM spans s LEFT JOIN capacity c USING (gpu_type), (SELECT unnest(range(10, 101, 10)) AS percent) p),
replay AS (
  SELECT gpu_type, percent, gpus, 0::BIGINT AS nth, 0.0::DOUBLE AS backlog, 0 AS in_a_row FROM sizes
  UNION ALL
  SELECT r.gpu_type, r.percent, r.gpus, w.nth,
         -- Residue of rounding is no backlog; a backlog moves on unrounded.
         CASE WHEN r.backlog + w.work - r.gpus / 2 > 5e-8 THEN r.backlog + w.work - r.gpus / 2 ELSE 0 END,
         CASE WHEN r.backlog + w.work - r.gpus / 2 > 5e-8 THEN r.in_a_row + 1 ELSE 0 END
  FROM replay r JOIN work w ON w.gpu_type = r.gpu_type AND w.nth = r.nth + 1
)
SELECT gpu_type, percent, gpus, count(*) FILTER (WHERE backlog > 0) AS backlog_half_hours, max(in_a_row) AS longest_backlog,
       max(backlog) AS max_backlog, max_by(backlog, nth) AS end_backlog
FROM replay GROUP BY gpu_type, percent, gpus
"""
