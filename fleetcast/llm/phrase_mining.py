"""Frequent phrases of each language, found by Toivonen's sampling method.

A phrase is a run of up to four words inside a piece of text between punctuation
marks. A phrase can only be frequent if the two phrases that it has without its
last and without its first word are. That gives these steps:

1. Phrases that are frequent in a sample of the texts are proposed.
2. One pass over all texts counts, exactly, every word and every phrase whose two
   shorter phrases are proposed. These are the proposed phrases and their negative
   border: the smallest phrases that the sample did not find frequent.
3. Where a phrase of the border is frequent after all, longer phrases may have been
   missed. So another pass counts every phrase that has not been counted yet and whose
   shorter ones are frequent, or not counted either. Phrases can grow by more than one
   word in this pass, so it leaves nothing to extend. It also looks up the words of the
   frequent phrases, since passes count 62-bit hashes.

The sample therefore decides how much the second pass has to count, never the result.

Proposed and frequent phrases are told by maps of ``MAP_BITS`` bits, which is all that
tasks and driver hold of them. At worst a full map lets phrases through that need not be
counted. :func:`score_phrases` turns counts into collocations.

A null text has no words. A null language is the language ``und``. Repeated rows count
as often as they stand there. Texts are read whole, whatever their length. A table
without frequent phrases gives no rows. Only the two named columns are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, SparkContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcast.llm.frames import written
from fleetcast.llm.word_arrays import text_blocks, window_hashes, word_hashes

#: Longest phrase, in words. The two low bits of a key hold the length less one.
LONGEST = 4
#: Share of the texts in the sample.
SAMPLE = 0.05
#: The map of proposed phrases takes this many bits: 32 MiB.
MAP_BITS = 1 << 28
UNKNOWN = "und"

_SPACE, _PIECE_END = 1, 2
_KIND = np.zeros(256, dtype=np.uint8)
_KIND[[9, 32]] = _SPACE
_KIND[list(b".,;:!?\n\x0b\x0c\r")] = _PIECE_END
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Bytes of text that are read at a time, phrases that are counted together, and those whose counts leave in one batch.
_BLOCK, _TOGETHER, _COUNTED = 1 << 21, 1 << 22, 1 << 17


class _Phrases:
    """The words of some texts, and the key of every phrase in them."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, salts: np.ndarray):
        kind = _KIND[data]
        inside = kind == 0
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        edges = bounds[(bounds > 0) & (bounds < len(data))]
        opens[edges] = inside[edges]
        closes[edges - 1] = inside[edges - 1]
        self.starts, self.ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        self.rows = np.searchsorted(bounds, self.starts, side="right") - 1
        # Grows at every piece end and at every new text, so it tells pieces apart.
        self.piece = np.searchsorted(np.flatnonzero(kind == _PIECE_END), self.starts) + self.rows
        self.words = word_hashes(data, self.starts, self.ends, lower=True)
        self.salts = salts

    def keys(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The key of each run of ``size`` words, and whether the run stays inside its piece."""
        hashes = window_hashes(self.words, size)
        n = len(hashes)
        keys = (hashes ^ self.salts[self.rows[:n]]) & ~np.uint64(3) | np.uint64(size - 1)
        return keys, self.piece[:n] == self.piece[size - 1:size - 1 + n]


def _in_map(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys >> np.uint64(64 - (MAP_BITS.bit_length() - 1))
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & np.uint8(1) == 1


def _map_of(keys: DataFrame) -> np.ndarray:
    """The map of the phrases in ``keys``, put together from 4 KiB parts."""
    place = F.shiftrightunsigned("key", 64 - (MAP_BITS.bit_length() - 1)) + 1
    parts = keys.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    bits = np.zeros(MAP_BITS // 8, dtype=np.uint8)
    for part, content in parts:
        bits[(part - 1) * len(content):part * len(content)] = np.frombuffer(content, dtype=np.uint8)
    return bits


@contextmanager
def _sent(context: SparkContext, *maps: np.ndarray | None) -> Iterator[Broadcast]:
    """Maps sent to all tasks, packed, and taken back when the block ends."""
    shared = context.broadcast([None if bits is None else pa.compress(bits, "zstd", asbytes=True) for bits in maps])
    yield shared
    shared.destroy()


def _received(shared: Broadcast) -> list[np.ndarray | None]:
    return [None if packed is None else np.frombuffer(pa.decompress(packed, MAP_BITS // 8, "zstd"), dtype=np.uint8) for packed in shared.value]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[_Phrases, np.ndarray, pa.RecordBatch]]:
    for batch in batches:
        salts = batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64)
        for first, end, data, bounds in text_blocks(batch.column(0), _BLOCK):
            yield _Phrases(data, bounds, salts[first:end]), data, batch.slice(first, end - first)


def _tallies(found: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """How often each key occurs in the arrays, many of which are counted together.

    A task holds the keys once, sorts them in place and hands the counts on in small batches.
    """
    held, size = np.empty(_TOGETHER, dtype=np.uint64), 0
    for keys in found:
        while len(keys):
            fitting = keys[:_TOGETHER - size]
            held[size:size + len(fitting)] = fitting
            size += len(fitting)
            keys = keys[len(fitting):]
            if size == _TOGETHER:
                yield from _counted(held)
                size = 0
    yield from _counted(held[:size])


def _counted(held: np.ndarray) -> Iterator[pa.RecordBatch]:
    held.sort()
    for i in range(0, len(held), _COUNTED):
        keys, counts = np.unique(held[i:i + _COUNTED], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["key", "n"])


def _count_all(texts: DataFrame) -> DataFrame:
    """Occurrences of every phrase: key, n."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = (phrases.keys(size) for phrases, _, _ in _blocks(batches) for size in range(1, LONGEST + 1))
        yield from _tallies(keys[whole] for keys, whole in runs)

    return texts.select("text", "salt").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _count_proposed(texts: DataFrame, maps: Broadcast) -> DataFrame:
    """Occurrences of every word, of all words of a language, and of the phrases whose two shorter phrases are in the map: key, n."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        (proposed,) = _received(maps)
        for phrases, _, _ in _blocks(batches):
            keys, whole = phrases.keys(1)
            yield keys
            yield phrases.salts[phrases.rows] | np.uint64(3)
            for size in range(2, LONGEST + 1):
                known = whole & _in_map(proposed, keys)
                keys, whole = phrases.keys(size)
                yield keys[whole & known[:len(keys)] & known[1:len(keys) + 1]]

    return texts.select("text", "salt").mapInArrow(lambda batches: _tallies(counted(batches)), "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _count_rest(texts: DataFrame, maps: Broadcast) -> DataFrame:
    """Occurrences of the phrases that were not counted before but may be frequent, and the words of all that may be: key, n, lang, phrase.

    The maps hold the proposed phrases and the frequent ones. ``n`` is 0 for phrases that were counted before.
    """
    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        proposed, frequent = _received(maps)
        for phrases, data, rows in _blocks(batches):
            lowered = _LOWER[data].tobytes()
            keys, whole = phrases.keys(1)
            possible, counted = _in_map(frequent, keys), np.ones(len(keys), dtype=bool)
            for size in range(1, LONGEST + 1):
                if size > 1:
                    known = _in_map(proposed, keys) & whole
                    keys, whole = phrases.keys(size)
                    n = len(keys)
                    counted = known[:n] & known[1:n + 1]
                    possible = whole & possible[:n] & possible[1:n + 1]
                    possible &= ~counted | _in_map(frequent, keys)
                at = np.flatnonzero(possible)
                found, first, times = np.unique(keys[at], return_index=True, return_counts=True)
                at = at[first]
                spans = zip(phrases.starts[at].tolist(), phrases.ends[at + size - 1].tolist())
                yield pa.RecordBatch.from_arrays([
                    pa.array(found.view(np.int64)), pa.array(np.where(counted[at], 0, times)), rows.column(2).take(pa.array(phrases.rows[at])),
                    pa.array([b" ".join(lowered[a:b].split()) for a, b in spans], pa.binary()).cast(pa.string()),
                ], ["key", "n", "lang", "phrase"])

    named = texts.select("text", "salt", "lang").mapInArrow(look_up, "key long, n long, lang string, phrase string")
    return named.groupBy("key").agg(F.sum("n").alias("n"), F.min("lang").alias("lang"), F.min("phrase").alias("phrase"))


def frequent_phrases(docs: DataFrame, least: int = 30, text: str = "text", lang: str = "lang") -> DataFrame:
    """Every phrase of one to four words that occurs ``least`` times in a language: lang, phrase, size, a, n.

    ``a`` counts its occurrences, overlapping ones included, and ``n`` all words of the language.
    """
    language = F.coalesce(F.col(lang).cast("string"), F.lit(UNKNOWN))
    texts = docs.select(F.col(text).alias("text"), language.alias("lang"), F.xxhash64(language).alias("salt"), F.xxhash64(*docs.columns).alias("_row")).where("text is not null")
    context = docs.sparkSession.sparkContext
    sample = texts.where(F.pmod("_row", F.lit(1000)) < int(1000 * SAMPLE))
    proposed = _map_of(_count_all(sample).where((F.col("n") >= max(2, int(SAMPLE * least))) & (F.col("key").bitwiseAND(3) < LONGEST - 1)))
    with _sent(context, proposed) as maps:
        counts = written(_count_proposed(texts, maps).where(F.col("n") >= least), "phrase-counts")
    with _sent(context, proposed, _map_of(counts)) as maps:
        found = _count_rest(texts, maps).join(counts.select("key", F.col("n").alias("before")), "key", "left")
        phrases = found.select("lang", "phrase", (F.col("key").bitwiseAND(3) + 1).cast("int").alias("size"), F.coalesce("before", "n").alias("a"))
        phrases = written(phrases.where(F.col("a") >= least), "phrases")
    # A language is a handful of rows, each with the number of its words.
    totals = phrases.select("lang").distinct().withColumn("key", F.xxhash64("lang").bitwiseOR(F.lit(3))).join(counts, "key").select("lang", "n")
    return phrases.join(totals, "lang")


def score_phrases(phrases: DataFrame, top: int = 2000, covered: int = 80) -> DataFrame:
    """The ``top`` collocations of each language: lang, rank, phrase, a, l, r, n, score.

    ``phrases`` comes from :func:`frequent_phrases`. Cutting a phrase in two gives its first part
    (``l`` occurrences) and its rest (``r``). The score is 2,000,000 x a / (l + r), rounded down, for the
    cut that makes it lowest; of equal ones the first. It is 1,000,000 where neither part occurs alone.
    A phrase is left out if a longer one holds it in at least ``covered`` percent of its occurrences.
    """
    words = F.split("phrase", " ")
    part = lambda first, length: F.array_join(F.slice(F.col("words"), first, length), " ")
    whole = phrases.where("size > 1").withColumn("words", words)
    counts = phrases.select("lang", F.col("phrase").alias("part"), F.col("a").alias("part_a"))
    cuts = whole.select("lang", "phrase", "a", "n", "words", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "n", "cut", part(F.lit(1), F.col("cut")).alias("first"), part(F.col("cut") + 1, F.col("size") - F.col("cut")).alias("rest"))
    cuts = cuts.join(counts.select("lang", F.col("part").alias("first"), F.col("part_a").alias("l")), ["lang", "first"])
    cuts = cuts.join(counts.select("lang", F.col("part").alias("rest"), F.col("part_a").alias("r")), ["lang", "rest"])
    # Decimals keep products exact where they outgrow 64 bits.
    exact = lambda column: F.col(column).cast("decimal(20,0)")
    scored = cuts.withColumn("twice", exact("a") * F.lit(2_000_000).cast("decimal(7,0)")).withColumn("parts", exact("l") + exact("r")).withColumn("score", F.expr("twice div parts"))
    lowest = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "cut", "l", "r", "a", "n")).alias("best")).select("lang", "phrase", "best.*")

    inner = F.filter(
        F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda length: F.transform(F.sequence(F.lit(1), F.col("size") - length + 1), lambda first: F.array_join(F.slice("words", first, length), " ")))),
        lambda p: p != F.col("phrase"),
    )
    longer = whole.where("size > 2").select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer_a"))
    kept = lowest.join(longer, ["lang", "phrase"], "left").where(F.col("longer_a").isNull() | (exact("longer_a") * 100 < exact("a") * covered))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return kept.withColumn("rank", rank).where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
