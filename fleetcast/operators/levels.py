"""Running GPU levels per pool and their half-hour statistics.

The running level of a pool is the prefix sum of its signed deltas in event
order. Ordering every event of a pool in one window would send a whole
pool, possibly a third of the trace, through one task. Instead the scan is
done in levels, each a window over bounded partitions:

1. Identical events (same pool, time, kind and deltas) are interchangeable,
   so they are first counted into *tie groups*: partial aggregation folds
   any pile-up of identical events before it is shuffled.
2. Inside each ``(pool, second)`` a window over the tie groups gives the
   local prefix before each group; a group of ``k`` events with delta ``d``
   after local prefix ``P`` holds levels ``P + d, ..., P + k d``, whose sum
   and maximum have closed forms. Per second: event count, net delta and
   the count, sum and maximum of local levels.
3. A window over the seconds of each half hour (at most 1,800 rows)
   composes those into half-hour summaries, and a window over a pool's
   half hours (one row per half hour of the time span, whatever the data
   volume) gives each half hour's offset, the sum of all earlier net deltas.

Composing shifts a part's levels by its offset: the sum gains count x
offset and the maximum gains offset. So mean = (count x offset + local
sum) / count and max = offset + local max.
Deltas are whole hundredths of a percent (bigint), so sums are exact, do
not depend on partitioning, and closed intervals return to exactly zero;
each result is divided once when converted to GPUs.

A level is defined only on rows whose own delta is present: a queue event
has no usage level and the reverse, but accumulation continues across them.
Event order within a pool is time, then ``end`` before ``start``, then the
three deltas ascending with NULLs last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcast.functions.columns import cents

BIN_SECONDS = 1800
# Hundredths of a percent per GPU.
_PER_GPU = 10000.0

_MEASURES = ("u", "p", "q")
_DELTA = {"u": "d_util", "p": "d_plan", "q": "d_queue"}


def _order_within_second():
    return [
        F.col("kind_rank"),
        F.col("cu").asc_nulls_last(), F.col("cp").asc_nulls_last(), F.col("cq").asc_nulls_last(),
    ]


def tie_groups(events: DataFrame, bin_seconds: int = BIN_SECONDS, weight: str | None = None) -> DataFrame:
    """Identical events counted, with the prefix sums before each group within its second.

    Columns: gpu_type, bin_start, time, kind_rank, cu, cp, cq, k, and
    pre_n, pre_u, pre_p, pre_q (events and deltas earlier in the same
    pool and second). With ``weight``, each event row stands for that many
    identical events.
    """
    count = F.sum(weight).cast("bigint") if weight else F.count(F.lit(1))
    fixed = events.select(
        *([F.col(weight)] if weight else []),
        "gpu_type",
        "time",
        (F.floor(F.col("time") / bin_seconds) * bin_seconds).cast("bigint").alias("bin_start"),
        F.when(F.col("kind") == "end", 0).otherwise(1).alias("kind_rank"),
        *(cents(_DELTA[m]).alias(f"c{m}") for m in _MEASURES),
    )
    # Identical events are counted before the shuffle, so a burst of them travels as one row per task.
    # Weighted events may cancel (a retracted event has weight -1).
    groups = fixed.groupBy(
        "gpu_type", "bin_start", "time", "kind_rank", "cu", "cp", "cq"
    ).agg(count.alias("k")).where(F.col("k") > 0)
    before = (
        Window.partitionBy("gpu_type", "time")
        .orderBy(*_order_within_second())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    k = F.col("k")
    return groups.select(
        "*",
        F.coalesce(F.sum(k).over(before), F.lit(0)).alias("pre_n"),
        *(F.coalesce(F.sum(k * F.coalesce(F.col(f"c{m}"), F.lit(0))).over(before), F.lit(0)).alias(f"pre_{m}")
          for m in _MEASURES),
    )


def _second_summaries(groups: DataFrame) -> DataFrame:
    """Per (pool, second): events, net deltas, and count/sum/max of levels local to the second."""
    k = F.col("k")
    aggs = [F.sum(k).alias("n_events")]
    for m in _MEASURES:
        d, pre = F.col(f"c{m}"), F.col(f"pre_{m}")
        present = d.isNotNull()
        # Levels P + d, ..., P + k d of a tie group: sum k P + d k (k + 1) / 2.
        level_sum = k * pre + d * ((k * (k + 1)) / 2).cast("bigint")
        aggs += [
            F.sum(k * F.coalesce(d, F.lit(0))).alias(f"net_{m}"),
            F.sum(F.when(present, k)).alias(f"cnt_{m}"),
            F.sum(F.when(present, level_sum)).alias(f"lsum_{m}"),
            F.max(F.when(present, pre + F.greatest(k * d, d))).alias(f"lmax_{m}"),
        ]
    return groups.groupBy("gpu_type", "bin_start", "time").agg(*aggs)


def _with_offsets(summaries: DataFrame, within: list[str], order: str) -> DataFrame:
    """Adds off_n and off_<m>: sums of the earlier rows' events and net deltas within ``within``."""
    earlier = Window.partitionBy(*within).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return summaries.select(
        "*",
        F.coalesce(F.sum("n_events").over(earlier), F.lit(0)).alias("off_n"),
        *(F.coalesce(F.sum(f"net_{m}").over(earlier), F.lit(0)).alias(f"off_{m}") for m in _MEASURES),
    )


def _compose(finer: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Summaries of consecutive parts (ordered by ``order``) combined into summaries per ``keys``.

    A part's levels shift by the net deltas of the parts before it, so the
    sum gains ``count x offset`` and the maximum gains ``offset``.
    """
    shifted = _with_offsets(finer, keys, order)
    aggs = [F.sum("n_events").alias("n_events")]
    for m in _MEASURES:
        cnt, off = F.col(f"cnt_{m}"), F.col(f"off_{m}")
        aggs += [
            F.sum(f"net_{m}").alias(f"net_{m}"),
            F.sum(cnt).alias(f"cnt_{m}"),
            F.sum(cnt * off + F.col(f"lsum_{m}")).alias(f"lsum_{m}"),
            F.max(off + F.col(f"lmax_{m}")).alias(f"lmax_{m}"),
        ]
    return shifted.groupBy(*keys).agg(*aggs)


def bin_summaries(groups: DataFrame) -> DataFrame:
    """Per (pool, bin): events, net deltas, and count/sum/max of local levels.

    Built from per-second summaries by a window over the seconds of each
    bin (at most one row per second of the half hour).
    """
    return _compose(_second_summaries(groups), ["gpu_type", "bin_start"], "time")


def _mean(m: str):
    cnt, off, lsum = F.col(f"cnt_{m}"), F.col(f"off_{m}"), F.col(f"lsum_{m}")
    return F.when(cnt > 0, (cnt * off + lsum).cast("double") / (cnt.cast("double") * F.lit(_PER_GPU)))


def pool_bin_stats(events: DataFrame, bin_seconds: int = BIN_SECONDS) -> DataFrame:
    """Per pool and half hour with events: use (mean, max), reservation and queue means.

    Means are over events, not over seconds, and ignore the level carried
    in from earlier bins; each is NULL when the bin has no such level.
    """
    return stats_from_summaries(bin_summaries(tie_groups(events, bin_seconds)))


def stats_from_summaries(summaries: DataFrame) -> DataFrame:
    """Bin statistics from per-bin summaries: each bin's offset is the sum of earlier net deltas.

    Summaries hold one row per pool and bin, so this step is small however
    many events they summarise; incremental jobs keep the summaries and
    rerun only this step when a late event shifts later bins.
    """
    stats = _with_offsets(summaries, ["gpu_type"], "bin_start")
    return stats.select(
        "gpu_type",
        "bin_start",
        _mean("u").alias("util_mean"),
        ((F.col("off_u") + F.col("lmax_u")).cast("double") / F.lit(_PER_GPU)).alias("util_max"),
        _mean("p").alias("plan_mean"),
        _mean("q").alias("queue_mean"),
        F.col("n_events").cast("bigint").alias("n_events"),
    )


# Tie groups are expanded in chunks of this many events, spread over tasks.
EXPAND_CHUNK = 100_000


def _expand(groups: DataFrame, chunk: int) -> DataFrame:
    """One row per event of each tie group, with ``i`` = 1..k.

    Groups are cut into chunks that are dealt out before they are expanded, so
    no task expands a huge group alone.
    """
    pieces = groups.select("*", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("k") - 1) / chunk).cast("bigint"))).alias("_c"))
    first = F.col("_c") * chunk + 1
    return pieces.repartition("gpu_type", "time", "_c").select(
        "*", F.explode(F.sequence(first, F.least(first + (chunk - 1), F.col("k")))).alias("i")
    ).drop("_c")


def pool_running_levels(events: DataFrame, bin_seconds: int = BIN_SECONDS, chunk: int = EXPAND_CHUNK) -> DataFrame:
    """GPUs used, reserved and queued right after each event, per pool.

    ``seq`` is the 1-based position of the event in its pool's order.
    """
    return levels_of_groups(tie_groups(events, bin_seconds), chunk)


def levels_of_groups(groups: DataFrame, chunk: int = EXPAND_CHUNK) -> DataFrame:
    """The levels after each event of ``groups`` (:func:`tie_groups`), which are read twice: for the offsets and for the events."""
    seconds = _second_summaries(groups)
    bins = _with_offsets(_compose(seconds, ["gpu_type", "bin_start"], "time"), ["gpu_type"], "bin_start").select(
        "gpu_type", "bin_start", *(F.col(f"off_{m}").alias(f"bin_{m}") for m in ("n", *_MEASURES))
    )
    # Offset of each second: earlier seconds of its bin plus earlier bins.
    within = _with_offsets(seconds, ["gpu_type", "bin_start"], "time")
    offsets = within.join(bins, ["gpu_type", "bin_start"]).select(
        "gpu_type", "bin_start", "time",
        *((F.col(f"off_{m}") + F.col(f"bin_{m}")).alias(f"abs_{m}") for m in ("n", *_MEASURES)),
    )
    expanded = _expand(groups.join(offsets, ["gpu_type", "bin_start", "time"]), chunk)
    i = F.col("i")

    def level(m: str):
        d = F.col(f"c{m}")
        total = F.col(f"abs_{m}") + F.col(f"pre_{m}") + i * d
        return F.when(d.isNotNull(), total.cast("double") / F.lit(_PER_GPU))

    return expanded.select(
        "gpu_type",
        (F.col("abs_n") + F.col("pre_n") + i).cast("bigint").alias("seq"),
        "time",
        level("u").alias("gpu_util"),
        level("p").alias("gpu_plan"),
        level("q").alias("gpu_queue"),
    )


# Reference statements (DuckDB dialect): a plain window per pool over all
# events, an independent check of the two-level scan above.

POOL_RUNNING_LEVELS_SQL = """
SELECT gpu_type, seq, time,
       CASE WHEN cu IS NOT NULL THEN CAST(lu AS DOUBLE) / 10000.0 END AS gpu_util,
       CASE WHEN cp IS NOT NULL THEN CAST(lp AS DOUBLE) / 10000.0 END AS gpu_plan,
       CASE WHEN cq IS NOT NULL THEN CAST(lq AS DOUBLE) / 10000.0 END AS gpu_queue
FROM (
  SELECT gpu_type, time, cu, cp, cq,
         row_number() OVER w AS seq,
         sum(coalesce(cu, 0)) OVER w AS lu,
         sum(coalesce(cp, 0)) OVER w AS lp,
         sum(coalesce(cq, 0)) OVER w AS lq
  FROM (
    SELECT gpu_type, time, CASE WHEN kind = 'end' THEN 0 ELSE 1 END AS kind_rank,
           CAST(round(d_util * 100) AS BIGINT) AS cu,
           CAST(round(d_plan * 100) AS BIGINT) AS cp,
           CAST(round(d_queue * 100) AS BIGINT) AS cq
    FROM capacity_event_log
  ) e
  WINDOW w AS (PARTITION BY gpu_type ORDER BY time, kind_rank, cu ASC NULLS LAST, cp ASC NULLS LAST,
               cq ASC NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
) l
"""

_LEVEL_CENTS_SQL = """
SELECT gpu_type, time, CAST(floor(time / 1800) * 1800 AS BIGINT) AS bin_start,
       CASE WHEN cu IS NOT NULL THEN lu END AS lu,
       CASE WHEN cp IS NOT NULL THEN lp END AS lp,
       CASE WHEN cq IS NOT NULL THEN lq END AS lq
FROM (
  SELECT gpu_type, time, cu, cp, cq,
         sum(coalesce(cu, 0)) OVER w AS lu,
         sum(coalesce(cp, 0)) OVER w AS lp,
         sum(coalesce(cq, 0)) OVER w AS lq
  FROM (
    SELECT gpu_type, time, CASE WHEN kind = 'end' THEN 0 ELSE 1 END AS kind_rank,
           CAST(round(d_util * 100) AS BIGINT) AS cu,
           CAST(round(d_plan * 100) AS BIGINT) AS cp,
           CAST(round(d_queue * 100) AS BIGINT) AS cq
    FROM capacity_event_log
  ) e
  WINDOW w AS (PARTITION BY gpu_type ORDER BY time, kind_rank, cu ASC NULLS LAST, cp ASC NULLS LAST,
               cq ASC NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
) l
"""

POOL_BIN_STATS_SQL = """
SELECT gpu_type, bin_start,
       CAST(sum(lu) AS DOUBLE) / (count(lu) * 10000.0) AS util_mean,
       CAST(max(lu) AS DOUBLE) / 10000.0 AS util_max,
       CAST(sum(lp) AS DOUBLE) / (count(lp) * 10000.0) AS plan_mean,
       CAST(sum(lq) AS DOUBLE) / (count(lq) * 10000.0) AS queue_mean,
       CAST(count(*) AS BIGINT) AS n_events
FROM level_cents GROUP BY gpu_type, bin_start
"""

LEVEL_CTES = [
    ("level_cents", _LEVEL_CENTS_SQL),
    ("pool_bin_stats", POOL_BIN_STATS_SQL),
]

__all__ = ["tie_groups", "bin_summaries", "stats_from_summaries", "pool_bin_stats", "pool_running_levels"]
