"""Quality filtering with thresholds that adapt to language and source.

Fixed cutoffs fail when languages and sites differ: a forum has more symbols
than a novel. Here each group of texts (one language and one source) sets its
own upper fence for each measure, from its own distribution.

Distributions are kept as mergeable quantile sketches: counts per bin of width
``BIN``. Sketches of two groups add up bin by bin, so partial sketches of each
task merge exactly, and the result does not depend on how rows are dealt out.
Groups below ``MIN_GROUP`` texts are judged by the merged sketch of their
language, and those of small languages by the sketch of all texts.

A measure's fence is its ``QUANTILE`` plus ``REACH`` times the distance from the
median to it, and at least ``MARGIN`` above the median, so that groups without
spread do not reject texts for a single symbol.

Null texts have no words and fail the base rules. Null languages and null
sources form groups of their own. Repeated rows are judged alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetcast.llm.frames import SPACES, shield, unshield, words_of, written

BIN = 0.01
MIN_GROUP = 200
QUANTILE, REACH = 0.75, 4.0
#: Least distance of a fence from the median, per measure.
MARGIN = {"symbol_share": 0.03, "dup_line_share": 0.35, "repeat_share": 0.25}

MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50
SYMBOLS = "#*$%&|<>"


def _once(value: Column, use) -> Column:
    # Binds a value to a name, so that it is worked out once per row.
    return F.element_at(F.transform(F.array(value), use), 1)


def repeated_words(words: Column) -> Column:
    """Words that lie in a run of three words found twice or more in the text, the first one included.

    The hash of each run and its place share one long number; sorting these puts equal
    runs side by side. Texts without equal runs skip the sorting.
    """
    runs = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))

    def count(runs: Column) -> Column:
        bits = F.length(F.bin(F.size(runs)))
        place = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1
        coded = F.sort_array(F.transform(runs, lambda x, i: F.call_function("shiftleft", x, bits).bitwiseOR(i.cast("long"))))
        run = lambda x: F.call_function("shiftrightunsigned", x, bits)
        equal = lambda coded: F.filter(coded, lambda x, i: F.coalesce((run(x) == run(F.get(coded, i - 1))) | (run(x) == run(F.get(coded, i + 1))), run(x) == run(F.get(coded, i + 1)), run(x) == run(F.get(coded, i - 1)), F.lit(False)))
        places = F.sort_array(F.transform(_once(coded, equal), lambda x: x.bitwiseAND(place)))
        covered = lambda places: F.transform(places, lambda x, i: F.least(F.lit(3).cast("long"), F.coalesce(F.get(places, i + 1) - x, F.lit(3).cast("long"))))
        return F.aggregate(_once(places, covered), F.lit(0).cast("long"), lambda total, x: total + x)

    counted = _once(runs, lambda runs: F.when(F.size(F.array_distinct(runs)) == F.size(runs), F.lit(0).cast("long")).otherwise(count(runs)))
    return F.when(F.size(words) < 4, F.lit(0).cast("long")).otherwise(counted)


def text_measures(docs: DataFrame, text: str = "text", keep: dict[str, str] | None = None) -> DataFrame:
    """Counts of each text, beside the columns named in ``keep`` (old name: new name)."""
    lines = F.filter(F.split(F.col("body"), "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    split = docs.select(*(F.col(a).alias(b) for a, b in (keep or {}).items()), F.coalesce(text, F.lit("")).alias("body"))
    split = split.withColumn("words", words_of(F.col("body"))).withColumn("lines", lines)
    return split.select(
        *(keep or {}).values(),
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.char_length(F.regexp_replace("body", f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
    )


def base_failed(measures: DataFrame) -> Column:
    """Too short, or more than half of it said before."""
    return (measures.n_words < MIN_WORDS) | (100 * measures.n_repeat_words > MAX_REPEAT_PERCENT * measures.n_words)


def _shares() -> dict[str, Column]:
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    return {"symbol_share": share("n_symbols", "word_chars"), "dup_line_share": share("n_dup_lines", "n_lines"), "repeat_share": share("n_repeat_words", "n_words")}


def quality_fences(measures: DataFrame) -> DataFrame:
    """Upper fence of each measure per (lang, source), in bins, from texts that pass the base rules."""
    bins = F.explode(F.array(*(F.struct(F.lit(name).alias("measure"), F.floor(share / BIN).cast("int").alias("bin")) for name, share in _shares().items())))
    texts = measures.where(~base_failed(measures)).select("lang", "source", bins.alias("at"))
    own = written(texts.groupBy("lang", "source", "at.measure", "at.bin").agg(F.count("*").alias("n")), "quality-sketches")

    def fences(sketches: DataFrame, keys: list[str]) -> DataFrame:
        """Quantiles from the running sum over the bins (at most 1 / BIN + 1 a measure)."""
        group = Window.partitionBy(*keys, "measure")
        upto = F.sum("n").over(group.orderBy("bin"))
        ranked = sketches.select(*keys, "measure", "bin", upto.alias("upto"), F.sum("n").over(group).alias("total"))
        at = lambda q: F.min(F.when(F.col("upto") >= q * F.col("total"), F.col("bin")))
        margin = F.coalesce(*(F.when(F.col("measure") == name, value / BIN) for name, value in MARGIN.items()))
        found = ranked.groupBy(*keys, "measure").agg(at(0.5).alias("median"), at(QUANTILE).alias("upper"), F.max("total").alias("total"))
        fence = F.greatest(F.col("upper") + REACH * (F.col("upper") - F.col("median")), F.col("median") + margin)
        found = found.where(F.col("total") >= (MIN_GROUP if keys else 1))
        return found.groupBy(*keys).agg(*(F.max(F.when(F.col("measure") == name, fence)).alias(name) for name in MARGIN))

    merged = lambda keys: own.groupBy(*keys, "measure", "bin").agg(F.sum("n").alias("n"))
    groups = measures.select("lang", "source").distinct()
    chosen = groups
    for level, keys in enumerate((["lang", "source"], ["lang"], [])):
        found = fences(own if level == 0 else merged(keys), keys).select(*(F.col(k).alias(f"{k}_{level}") for k in keys), F.struct(*MARGIN).alias(f"fences_{level}"))
        same = F.lit(True)
        for k in keys:
            same = same & F.col(k).eqNullSafe(F.col(f"{k}_{level}"))
        chosen = chosen.join(found, same, "left")
    return chosen.select("lang", "source", F.coalesce("fences_0", "fences_1", "fences_2").alias("fences"))


def judge_quality(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """One row per document: its id, counts, shares, the fences of its group, ``base_failed`` and ``kept``."""
    measures = written(text_measures(docs, text, {doc_id: "doc_id", lang: "lang", source: "source"}), "quality-measures")
    fences = written(quality_fences(measures), "quality-fences").select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), "fences")
    judged = measures.withColumn("base_failed", base_failed(measures)).join(fences, F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source")), "left")
    within = F.lit(True)
    for name, share in _shares().items():
        within = within & F.coalesce(F.floor(share / BIN) <= F.col(f"fences.{name}"), F.lit(True))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", (~F.col("base_failed") & within).alias("kept"), "lang", "source", "fences")
