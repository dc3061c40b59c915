"""Mixing sources to target weights along a training curriculum.

**Targets.** The mix takes ``share`` times the words of all documents. Each
source's part follows its weight but stops at ``repeats`` times its own words;
what it cannot use goes to the others, again by weight.

**Schedule.** A source's weight changes linearly over training, from
``1 - tilt`` to ``1 + tilt`` times its mean. The integral of that line gives
the words of the source that are due by any moment. Documents stand in a fixed
shuffled order within their source; the moment when the words before a
document are due is its training position between 0 and 1. A source that is
taken more than once goes through its documents again, so a document has one
position per time it is taken. Sorting by position gives the training order.

Sources are ranked by the code points of their names, null last. Null texts
and texts without words have size 0: they are taken as often as their
neighbours in the shuffled order, and add no words. The order comes from hashes
of id and text, so reruns agree. Repeated rows stand side by side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetcast.llm.frames import n_words, shield, unshield, written

WEIGHTS = (5.0, 2.0, 1.0)
#: Early or late emphasis of the sources, repeating like the weights.
TILTS = (-0.5, 0.0, 0.5)
SHARE, REPEATS = 1.5, 2
#: A source's shuffled order is cut into 2 ** STRETCH_BITS stretches whose words are summed apart.
STRETCH_BITS = 12


def _cycle(values: tuple[float, ...], rank: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, values)), (F.pmod(rank, F.lit(len(values))) + 1).cast("int"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, tilts: tuple[float, ...] = TILTS, share: float = SHARE, repeats: int = REPEATS) -> DataFrame:
    """Words to take of each source, from one row per source (``source``, ``source_size``).

    The level at which all weights are served is found in one pass: sources are
    sorted by the level at which they are used up, and the last one that is
    used up splits them.
    """
    ranked = sizes.withColumn("rank", F.row_number().over(Window.orderBy("source")) - 1)
    ranked = ranked.withColumn("weight", _cycle(weights, F.col("rank"))).withColumn("tilt", _cycle(tilts, F.col("rank")))
    full = F.col("source_size") * float(repeats)
    by_level = Window.orderBy(full / F.col("weight"), "rank")
    everything = Window.partitionBy(F.lit(0))
    ranked = (
        ranked.withColumn("wanted", F.sum("source_size").over(everything) * share)
        .withColumn("used_up", F.sum(full).over(by_level.rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn("open_weight", F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", (F.col("wanted") - F.coalesce("used_up", F.lit(0.0))) / F.col("open_weight"))

    )
    # Sources after the first one that is not used up come out with lower levels.
    first_open = F.max(F.when(F.col("level") * F.col("weight") <= full, F.col("level"))).over(everything)
    return ranked.withColumn("final_level", first_open).select(
        "source", "source_size", "tilt", F.least(full, F.coalesce(F.col("final_level") * F.col("weight"), full)).alias("target"),
    )


def moment_due(part: Column, tilt: Column) -> Column:
    """When a ``part`` (0 to 1) of a source's words is due, under a weight of 1 - tilt + 2 * tilt * t.

    Solves ``(1 - tilt) * t + tilt * t * t = part`` for t, in the form that
    holds for a tilt of 0 too.
    """
    early = 1 - tilt
    return F.least(F.lit(1.0), 2 * part / (early + F.sqrt(early * early + 4 * tilt * part)))


def place_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", weights: tuple[float, ...] = WEIGHTS, tilts: tuple[float, ...] = TILTS, share: float = SHARE, repeats: int = REPEATS) -> DataFrame:
    """All columns of ``docs`` and ``mix``: size, source_size, target, taken, and the positions of each document."""
    rows, names = shield(docs)
    key = F.xxhash64(F.col(names[doc_id]), F.col(names[text]))
    # A name that is never null and keeps the order of the sources, null last.
    name = F.coalesce(F.concat(F.lit("0"), F.col(names[source])), F.lit("1"))
    rows = rows.select("*", name.alias("source"), n_words(F.col(names[text])).alias("size"), key.alias("key"))
    rows = rows.withColumn("stretch", F.shiftrightunsigned("key", 64 - STRETCH_BITS).cast("int"))
    sums = written(rows.groupBy("source", "stretch").agg(F.sum("size").alias("stretch_size")), "mix-stretches")
    targets = source_targets(sums.groupBy("source").agg(F.sum("stretch_size").alias("source_size")), weights, tilts, share, repeats)
    before = F.coalesce(F.sum("stretch_size").over(Window.partitionBy("source").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = sums.withColumn("start", before).join(targets, "source")
    starts = written(starts.select("source", "stretch", "start", "source_size", "tilt", "target"), "mix-starts")
    rows = rows.join(starts, ["source", "stretch"])
    within = Window.partitionBy("source", "stretch").orderBy("key", "size").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("first_word", F.col("start") + F.coalesce(F.sum("size").over(within), F.lit(0)))
    # A document is taken in each pass in which its middle word is still wanted.
    passes = F.filter(F.sequence(F.lit(0), F.lit(repeats - 1)), lambda p: p * F.col("source_size") + F.col("first_word") + F.col("size") / 2 <= F.col("target"))
    rows = rows.withColumn("passes", passes)
    part = lambda p: F.least(F.lit(1.0), F.coalesce(F.try_divide(p * F.col("source_size") + F.col("first_word"), F.col("target")), F.lit(0.0)))
    positions = F.transform("passes", lambda p: moment_due(part(p), F.col("tilt")))
    mix = F.struct("size", "source_size", "target", (F.size("passes") * F.col("size")).alias("taken"), positions.alias("positions"))
    return rows.select(*unshield(names), mix.alias("mix"))


def training_order(placed: DataFrame) -> DataFrame:
    """One row per time a document is taken, range-sorted by training position, without the ``mix`` column."""
    rows, names = shield(placed)
    mix = names.pop("mix")
    rows = rows.withColumn("position", F.explode(f"{mix}.positions"))
    return rows.repartitionByRange("position").sortWithinPartitions("position").select(*unshield(names))
