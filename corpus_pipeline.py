"""From raw documents to a tokenized training mix.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, root)``, where ``docs`` is what
the step before it kept and ``root`` the folder with the tables, and returns a DataFrame.
``run`` applies them all and writes each result before the next step reads it. Columns that
the steps don't know (``KNOWN``) pass through all but the last, whatever their names.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.llm.curriculum_mix import place_documents, training_order
from fleetcast.llm.frames import written
from fleetcast.llm.minhash_join import drop_near_duplicates
from fleetcast.llm.queries import table, tokenizer_json, toxicity_model
from fleetcast.llm.site_lines import drop_site_lines
from fleetcast.llm.toxicity import TOXIC_FROM, score_toxicity
from fleetcast.llm.tree_bpe import encode_texts

#: Percent of common shingles from which two documents of the mix count as near copies.
SIMILARITY = 80
KNOWN = ("doc_id", "text", "lang", "source", "n_chars")

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keeping_columns(stage: Stage) -> Stage:
    """The stage with the columns of its input as its output; unknown ones can't clash with those that it adds meanwhile."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
        aside = {name: f"_aside_{i}" for i, name in enumerate(docs.columns) if name not in KNOWN}
        rows = stage(spark, docs.withColumnsRenamed(aside), root)
        return rows.select(*(F.col(aside.get(name, name)).alias(name) for name in docs.columns))

    return run_stage


@keeping_columns
def reject_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold."""
    model = toxicity_model(docs, table(spark, root, "labels"))
    return score_toxicity(docs, model).where(F.col("toxicity.score") < TOXIC_FROM)


@keeping_columns
def clean_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Every document without the lines that its source repeats across pages."""
    cleaned = drop_site_lines(docs)
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn("n_chars", F.when(F.col("lines_dropped") > 0, F.char_length("text").cast("long")).otherwise(F.col("n_chars")))


@keeping_columns
def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs, similarity=SIMILARITY)


@keeping_columns
def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The training mix in training order; a document appears as often as the mix takes it."""
    return training_order(place_documents(docs))


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document, and the text they decode to."""
    encoded = encode_texts(docs.select("doc_id", "lang", "source", "text"), tokenizer_json(), decoded="decoded").drop("text")
    return encoded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("toxicity", reject_toxic),
    ("line dedup", clean_lines),
    ("near dedup", keep_one_of_each),
    ("mixing", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply every stage to the ``documents`` table of ``root``."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
