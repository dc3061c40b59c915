"""Language identification with Bloom filters sliced by language.

A filter's slot holds one bit per language instead of a single bit. The slots
of an n-gram, combined with AND, give at once every language that has the
n-gram. A text's languages are counted over its n-grams, each count is
corrected for the hits that chance gives in that language's filter, and the
largest share decides.

The filters are filled from labelled texts: a language's n-grams are those
found in at least ``MIN_SHARE`` of its texts, so a foreign sentence in a few
texts adds nothing. Null texts and texts without a letter are ``und`` with
score 0. So is every text when there are no labelled texts to learn from.
Repeated rows get equal results; equal counts go to the first language by name.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcast.llm.frames import shield, unshield
from fleetcast.llm.word_arrays import mix, text_blocks

#: Bytes of a lower-cased text that make one n-gram.
GRAM = 5
#: Labelled texts of each language that its filter is filled from, about.
FIT_DOCUMENTS = 20_000
#: Share of a language's texts that must hold an n-gram.
MIN_SHARE = 0.01
#: Slots of a filter (a power of two), and slots per n-gram.
SLOTS, PROBES = 1 << 20, 3
UNKNOWN = "und"


@dataclass
class LanguageFilters:
    """``slots[p]`` holds the bits of languages ``64 * p`` to ``64 * p + 63``."""

    languages: list[str]
    slots: np.ndarray

    def false_hits(self) -> np.ndarray:
        """Chance that a foreign n-gram seems to be in each language."""
        full = [np.mean((self.slots[k // 64] >> np.uint64(k % 64)) & np.uint64(1)) for k in range(len(self.languages))]
        return np.array(full) ** PROBES


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes that start at each byte; the last ones are left out."""
    n = max(0, len(data) - GRAM + 1)
    packed = np.zeros(n, dtype=np.uint64)
    for k in range(GRAM):
        packed |= data[k:k + n].astype(np.uint64) << np.uint64(8 * k)
    return mix(packed)


def _probes(grams: np.ndarray) -> list[np.ndarray]:
    return [((grams >> np.uint64(20 * k)) & np.uint64(SLOTS - 1)).astype(np.int64) for k in range(PROBES)]


def build_filters(grams: dict[str, np.ndarray]) -> LanguageFilters:
    """Filters of the given n-gram hashes per language."""
    languages = sorted(grams)
    slots = np.zeros((len(languages) // 64 + 1, SLOTS), dtype=np.uint64)
    for k, language in enumerate(languages):
        for probe in _probes(grams[language]):
            slots[k // 64, probe] |= np.uint64(1 << (k % 64))
    return LanguageFilters(languages, slots)


def fit_languages(docs: DataFrame, text: str = "text", lang: str = "lang", fit_documents: int = FIT_DOCUMENTS) -> LanguageFilters:
    """Fill the filters from the labelled rows of ``docs``.

    A language's texts all take part up to ``fit_documents``; beyond that about
    that many do, chosen by a hash of the text. So a rare language is learned
    from all its texts, however many the others have.
    """
    labelled = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    sizes = labelled.groupBy("lang").agg(F.approx_count_distinct("text").alias("texts")).where(F.col("texts") > fit_documents).collect()
    parts = F.coalesce(*(F.when(F.col("lang") == r["lang"], r["texts"]) for r in sizes), F.lit(1))
    chosen = labelled.where(F.pmod(F.xxhash64("text"), parts) < fit_documents).dropDuplicates(["lang", "text"])

    def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, list[np.ndarray]] = {}

        def partial() -> Iterator[pa.RecordBatch]:
            for language, parts in found.items():
                grams, counts = np.unique(np.concatenate(parts), return_counts=True)
                # The null n-gram carries the number of texts.
                yield pa.RecordBatch.from_arrays([
                    pa.array([language] * (len(grams) + 1), pa.string()),
                    pa.array([None, *grams.view(np.int64)], pa.int64()),
                    pa.array([len(parts), *counts], pa.int64()),
                ], ["lang", "gram", "texts"])
            found.clear()

        for batch in batches:
            languages = batch.column(1)
            for first, _, data, bounds in text_blocks(pc.utf8_lower(batch.column(0))):
                for i in range(len(bounds) - 1):
                    found.setdefault(languages[first + i].as_py(), []).append(np.unique(gram_hashes(data[bounds[i]:bounds[i + 1]])))
                if sum(map(len, found.values())) > 500:
                    yield from partial()
        yield from partial()

    counts = chosen.mapInArrow(count_grams, "lang string, gram long, texts long").groupBy("lang", "gram").agg(F.sum("texts").alias("texts"))
    totals = {r["lang"]: r["texts"] for r in counts.where("gram is null").collect()}
    enough = F.coalesce(*(F.when(F.col("lang") == k, max(1.0, MIN_SHARE * n)) for k, n in totals.items()), F.lit(1.0))
    # At most (distinct n-grams of a text) / MIN_SHARE of them per language pass.
    kept = counts.where(F.col("gram").isNotNull() & (F.col("texts") >= enough)).select("lang", "gram").toPandas() if totals else None
    return build_filters({k: (kept.gram[kept.lang == k].to_numpy(np.int64).view(np.uint64)) for k in totals})


def count_languages(filters: LanguageFilters, data: np.ndarray, bounds: np.ndarray, false_hits: np.ndarray) -> np.ndarray:
    """Corrected share of each text's n-grams that each language has; a row per text."""
    grams = gram_hashes(data)
    probes = _probes(grams)
    last = np.maximum(np.minimum(bounds[1:] - GRAM + 1, len(grams)), 0)
    first = np.minimum(np.minimum(bounds[:-1], last), len(grams))
    n = last - first
    shares = np.zeros((len(n), len(filters.languages)))
    for plane in range(0, len(filters.languages), 64):
        slots = filters.slots[plane // 64]
        masks = slots[probes[0]] & slots[probes[1]] & slots[probes[2]]
        for k in range(plane, min(plane + 64, len(filters.languages))):
            hits = np.concatenate([[0], np.cumsum((masks >> np.uint64(k - plane)) & np.uint64(1))])
            shares[:, k] = hits[last] - hits[first]
    shares = (shares / np.maximum(n, 1)[:, None] - false_hits) / np.maximum(1 - false_hits, 1e-9)
    return np.clip(shares, 0, 1)


def predict_languages(docs: DataFrame, filters: LanguageFilters, text: str = "text") -> DataFrame:
    """All columns of ``docs`` and ``language``: a struct of name and score.

    The score is the best language's share of n-grams against the best and
    second best together.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)  # SLOTS words per 64 languages

    @F.arrow_udf("struct<name:string,score:double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        filters = shared.value
        false_hits, names = filters.false_hits(), np.array([*filters.languages, UNKNOWN], dtype=object)
        for batch in batches:
            lettered = pc.fill_null(pc.match_substring_regex(batch, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            best = np.full(len(batch), len(filters.languages))
            score = np.zeros(len(batch))
            for first, end, data, bounds in text_blocks(pc.utf8_lower(batch), 1 << 19) if filters.languages else ():
                shares = count_languages(filters, data, bounds, false_hits)
                order = np.sort(shares, axis=1)[:, ::-1]
                second = order[:, 1] if shares.shape[1] > 1 else np.zeros(len(order))
                best[first:end] = shares.argmax(axis=1)
                score[first:end] = order[:, 0] / np.maximum(order[:, 0] + second, 1e-9)
            best[~lettered], score[~lettered] = len(filters.languages), 0
            yield pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(score)], ["name", "score"])

    rows, given = shield(docs)
    return rows.select(*unshield(given), predict(F.col(given[text])).alias("language"))
