"""Near-duplicate documents by joining MinHash signatures on their coordinates.

**Sets.** A document's set holds its distinct shingles of five words, A-Z in lower
case. Documents with equal sets form one class, and only its smallest id goes on.

**Join.** A signature has ``COORDINATES`` values. Two sets that are similar enough to
link agree in at least ``least_matches`` of them (all but three links in 100,000 at the
threshold itself, fewer above it). So they share one of the ``COORDINATES - matches + 1``
rarest values of either, and only these are posted. Common values are skipped, which
keeps boilerplate from filling a list. Each list compares its members with its most
typical one: collisions are counted over the whole signatures, pairs with fewer matches
are dropped, and the rest are confirmed on the full sets.

**What lists leave open.** Members of a list that ended up in different components, and
were not compared with each other, are joined once more on the rarest shingles of
their full sets. This join skips pairs whose sizes or places rule a link out, and its
pairs pass the same count of collisions before their full sets are compared. So no list needs a cap, and a group of thousands of near copies costs a
comparison with one typical member each, not one per pair.

Rows with a null id take no part: they have no component and are kept. Null
texts and texts without words have an empty set and link with nothing. Rows that share an
id count as one document for linking.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcast.llm.components import connected_components
from fleetcast.llm.frames import passing_tables, written
from fleetcast.llm.word_arrays import mix, text_blocks, window_hashes, word_bounds, word_hashes

SHINGLE = 5
#: Documents link when 100 * common shingles >= similarity * all their shingles.
SIMILARITY = 85
COORDINATES = 64
#: Share of the links at the threshold whose signatures may agree too rarely.
MISSED = 3e-5
#: Slots of the table that tells common values from rare ones (a power of two).
SLOTS = 1 << 20

_SEEDS = np.random.default_rng(5).integers(1, 1 << 63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def least_matches(similarity: int) -> int:
    """The coordinates in which all but ``MISSED`` of the links at ``similarity`` percent agree."""
    share, fewer = similarity / 100, 0.0
    for matches in range(COORDINATES):
        fewer += comb(COORDINATES, matches) * share**matches * (1 - share) ** (COORDINATES - matches)
        if fewer > MISSED:
            return matches
    return COORDINATES


def shingle_sets(texts: pa.Array, shingle: int = SHINGLE) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for _, _, data, bounds in text_blocks(texts):
        starts, ends, first = word_bounds(data, bounds)
        words = word_hashes(data, starts, ends, lower=True)
        shingles = window_hashes(words, shingle)
        for a, b in zip(first[:-1], first[1:]):
            if b - a >= shingle:
                yield np.unique(shingles[a:b - shingle + 1])
            else:  # too short for a shingle: the whole sequence is one
                yield window_hashes(words[a:b], b - a) if b > a else words[:0]


def signature_of(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each coordinate's hash over a set, shortened to 32 bits."""
    least = np.full(COORDINATES, np.iinfo(np.uint64).max)
    for i in range(0, len(shingles), 2048):
        np.minimum(least, (shingles[i:i + 2048, None] * _SEEDS).min(axis=0), out=least)
    return (mix(least) >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, keys, signatures = [], [], []
        for shingles in shingle_sets(batch.column(1)):
            sizes.append(len(shingles))
            keys.append(np.array([shingles.sum(), mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum()]).tobytes() if len(shingles) else None)
            signatures.append(signature_of(shingles) if len(shingles) else None)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(signatures, pa.list_(pa.int32()))], ["doc_id", "n_shingles", "set_key", "signature"])


def _frequencies(counts: DataFrame, total: int) -> Broadcast:
    """The common slots of ``counts`` (slot, n), which add up to ``total``, as an array on every executor.

    Only slots far above the mean are told apart, at most an eighth of them all.
    """
    table = np.zeros(SLOTS, dtype=np.int32)
    seen = counts.where(F.col("n") > 8 * (1 + total // SLOTS)).select("slot", F.least("n", F.lit(2**31 - 1)).cast("int").alias("n")).toPandas()
    table[seen.slot.to_numpy(np.int64)] = seen.n
    return counts.sparkSession.sparkContext.broadcast(table)


def _posted(classes: DataFrame, matches: int) -> DataFrame:
    """The rarest coordinate values of each class, and how typical the class is."""
    values = classes.select(F.posexplode("signature").alias("at", "value"))
    common = _frequencies(values.groupBy(F.pmod(F.xxhash64("at", "value"), F.lit(SLOTS)).alias("slot")).agg(F.count("*").alias("n")), classes.count() * COORDINATES)
    slots = F.transform("signature", lambda x, i: F.pmod(F.xxhash64(i, x), F.lit(SLOTS)).cast("int"))

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            values = batch.column(1).flatten().to_numpy().reshape(-1, COORDINATES).view(np.uint32).astype(np.int64)
            values += np.arange(COORDINATES, dtype=np.int64) << 32
            counts = common.value[batch.column(2).flatten().to_numpy().reshape(-1, COORDINATES)]
            rarest = np.lexsort((values, counts), axis=1)[:, :COORDINATES - matches + 1]
            posted = np.take_along_axis(values, rarest, axis=1)
            typical = np.log2(1.0 + counts).sum(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(typical), pa.ListArray.from_arrays(pa.array(np.arange(len(posted) + 1, dtype=np.int32) * posted.shape[1]), pa.array(posted.ravel()))], ["id", "typical", "values"])

    return classes.select("id", "signature", slots.alias("slots")).mapInArrow(post, "id long, typical double, values array<long>").select("id", "typical", F.explode("values").alias("value"))


def colliding(pairs: DataFrame, classes: DataFrame, matches: int) -> DataFrame:
    """The pairs (a, b) whose signatures agree in at least ``matches`` coordinates."""
    side = lambda name: classes.select(F.col("id").alias(name), F.col("signature").alias(f"signature_{name}"))
    collisions = F.size(F.filter(F.zip_with("signature_a", "signature_b", lambda x, y: x == y), lambda same: same))
    return pairs.join(side("a"), "a").join(side("b"), "b").where(collisions >= matches).select("a", "b")


def confirm(pairs: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for one, two in zip(batch.column(2), batch.column(3)):
                one, two = (np.frombuffer(x.as_buffer(), np.uint64) for x in (one, two))
                common = len(np.intersect1d(one, two, assume_unique=True))
                linked.append(100 * common >= similarity * (len(one) + len(two) - common))
            yield batch.filter(pa.array(linked, pa.bool_())).select(["a", "b"])

    side = lambda name: sets.select(F.col("id").alias(name), F.col("shingles").alias(f"set_{name}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "set_a", "set_b").mapInArrow(check, "a long, b long")


def exact_links(groups: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """Pairs of different ``groups`` (id, group) that may link, by their ``sets`` (id, shingles): none that links is left out.

    Shingles stand in one order for all sets, rare ones first. A pair's first common
    shingle bounds how many they can share, which must reach what their sizes ask for.
    """

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(SLOTS, dtype=np.int64)
        for batch in batches:
            joined = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint64)
            n += np.bincount((joined & np.uint64(SLOTS - 1)).astype(np.int64), minlength=SLOTS)
        slot = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(n[slot])], ["slot", "n"])

    total = sets.agg(F.sum(F.octet_length("shingles") / 8)).first()[0] or 0
    common = _frequencies(sets.select("shingles").mapInArrow(slots, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")), int(total))

    def rare_first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, posted = [], []
            for row in batch.column(1):
                shingles = np.frombuffer(row.as_buffer(), np.uint64)
                order = np.lexsort((shingles, common.value[(shingles & np.uint64(SLOTS - 1)).astype(np.int64)]))
                # A partner shares at least ``similarity`` percent of this set.
                most = len(shingles) + similarity * len(shingles) // -100 + 1
                sizes.append(len(shingles))
                posted.append(shingles[order[:most]].view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(posted, pa.list_(pa.int64()))], ["id", "size", "posted"])

    # Only the few rarest shingles of a set travel to its group, not the set.
    rarest = sets.select("id", "shingles").mapInArrow(rare_first, "id long, size long, posted array<long>")
    posted = written(rarest.join(groups, "id").select("id", "group", "size", F.posexplode("posted").alias("at", "shingle")), "rare-shingles")
    one, two = posted.alias("one"), posted.alias("two")
    # common >= similarity / (100 + similarity) * (both sizes)
    reachable = F.expr(f"{100 + similarity} * least(one.size - one.at, two.size - two.at) >= {similarity} * (one.size + two.size)")
    return one.join(two, (F.col("one.shingle") == F.col("two.shingle")) & (F.col("one.id") < F.col("two.id")) & (F.col("one.group") != F.col("two.group")) & reachable).select(F.col("one.id").alias("a"), F.col("two.id").alias("b")).distinct()


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: int = SIMILARITY) -> DataFrame:
    """Per row of ``docs``: doc_id, n_shingles, component_id, and ``kept`` for one document of each component.

    Documents link from ``similarity`` percent of common shingles on.
    """
    with passing_tables(docs.sparkSession):
        return written(_near_duplicates(docs, doc_id, text, similarity), "near-duplicates", lasting=True)


def _near_duplicates(docs: DataFrame, doc_id: str, text: str, similarity: int) -> DataFrame:
    matches = least_matches(similarity)
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    signed = written(texts.mapInArrow(_sign, "doc_id long, n_shingles long, set_key binary, signature array<int>"), "signatures")
    classes = signed.where("doc_id is not null and set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("id"), F.first("signature").alias("signature"))
    classes = written(classes, "classes")

    posted = written(_posted(classes, matches), "postings")
    lists = posted.groupBy("value").agg(F.count("*").alias("members"), F.max(F.struct("typical", "id"))["id"].alias("pivot")).where("members > 1")
    members = written(posted.join(lists, "value").select("value", "id", "pivot", "members"), "lists")
    pairs = members.where("id <> pivot").select(F.least("id", "pivot").alias("a"), F.greatest("id", "pivot").alias("b")).distinct()
    close = written(colliding(pairs, classes, matches), "close-pairs")

    # One pass over the texts fetches every set that is looked at below.
    wanted = close.select(F.explode(F.array("a", "b")).alias("id")).unionByName(members.where("members > 2").select("id")).distinct()

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([s.tobytes() for s in shingle_sets(batch.column(1))], pa.binary())], ["id", "shingles"])

    sets = written(texts.join(wanted, texts.doc_id == wanted.id).select("id", "text").mapInArrow(full_sets, "id long, shingles binary"), "full-sets")
    links = written(confirm(close, sets, similarity), "links")
    components = connected_components(links)

    grouped = members.where("id <> pivot and members > 2").join(components.withColumnRenamed("node", "id"), "id", "left").select("value", "id", F.coalesce("component", "id").alias("group"))
    grouped = written(grouped, "grouped-lists")
    open_lists = grouped.groupBy("value").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high").select("value")
    undecided = written(grouped.join(open_lists, "value", "left_semi").select("id", "group").distinct(), "undecided")
    closer = written(colliding(exact_links(undecided, sets, similarity), classes, matches), "closer-pairs")
    more = written(confirm(closer, sets, similarity), "more-links")
    if not more.isEmpty():
        components = connected_components(links.unionByName(more))

    named = classes.select("set_key", "id").join(components.withColumnRenamed("node", "id"), "id", "left").select("set_key", F.coalesce("component", "id").alias("component"))
    found = signed.select("doc_id", "n_shingles", "set_key").join(written(named, "class-components"), "set_key", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: int = SIMILARITY) -> DataFrame:
    """``docs`` with one document of each component; of rows that share an id, one stays."""
    # Written apart, the ids show their true size, so Spark moves the texts only when the ids are too many to send around.
    dropped = written(near_duplicates(docs, doc_id, text, similarity).where("not kept").select(F.col("doc_id").alias("_dropped")).distinct(), "dropped-ids")
    left = docs.join(dropped, docs[doc_id] == F.col("_dropped"), "left_anti")
    repeated = written(docs.groupBy(doc_id).count().where(F.col(doc_id).isNotNull() & (F.col("count") > 1)).select(F.col(doc_id).alias("_repeated")), "repeated-ids")
    if repeated.isEmpty():
        return left
    again = left.join(repeated, left[doc_id] == F.col("_repeated"), "left_semi").dropDuplicates([doc_id])
    return left.join(repeated, left[doc_id] == F.col("_repeated"), "left_anti").unionByName(again)
