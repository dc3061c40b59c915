"""The corpus operators applied to the tables of a folder.

Each function takes ``(spark, root)`` and reads whole tables: ``documents`` (doc_id,
text, lang, source), ``labels`` (doc_id, toxic, quality), ``pages`` (page_id, url, html) and
``embeddings`` (vec_id, embedding), each stored as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.llm.curriculum_mix import place_documents
from fleetcast.llm.frames import written
from fleetcast.llm.hash_forest import nearest_vectors
from fleetcast.llm.language_filters import fit_languages, predict_languages
from fleetcast.llm.main_text import extract_main_text
from fleetcast.llm.minhash_join import near_duplicates
from fleetcast.llm.passage_dedup import cut_repeated_passages
from fleetcast.llm.phrase_mining import frequent_phrases, score_phrases
from fleetcast.llm.quality_classifier import fit_quality, score_quality
from fleetcast.llm.quality_fences import judge_quality
from fleetcast.llm.site_lines import drop_site_lines
from fleetcast.llm.toxicity import TOXIC_FROM, ToxicityModel, fit_toxicity, score_toxicity
from fleetcast.llm.tree_bpe import encode_texts

TOKENIZER = "word_bpe_49k.json"
#: Documents count as good from this quality score.
GOOD_FROM = 0.7


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer file's text; by default the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        return file.read()


def fold(doc_id: str, folds: int) -> Column:
    """A fixed fold of each document, from the checksum of its id as text."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds, F.lit(0))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every vector whose id is divisible by 20."""
    return nearest_vectors(table(spark, root, "embeddings"), "vec_id % 20 = 0", k=20)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate component of every document, and whether the document represents it."""
    return near_duplicates(table(spark, root, "documents"))


def documents_without_site_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without the lines that its source repeats across pages."""
    return drop_site_lines(table(spark, root, "documents").select("doc_id", "source", "text"))


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """The article text of every page, and its length in characters."""
    pages = extract_main_text(table(spark, root, "pages").select("page_id", "url", "html"), into="text")
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts of every document and the verdict of its group's own thresholds."""
    return judge_quality(table(spark, root, "documents")).drop("lang", "source", "fences")


def tokenized_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of every document, with digests of its token ids and of the decoded text."""
    rows = encode_texts(table(spark, root, "documents").select("doc_id", "text"), tokenizer_json(), decoded="decoded")
    n_tokens = (F.octet_length("token_ids") / 4).cast("long")
    return rows.select("doc_id", n_tokens.alias("n_tokens"), F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def documents_without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that an earlier document already has, and a digest of those that stay."""
    return cut_repeated_passages(table(spark, root, "documents")).select("doc_id", "n_words", "n_removed", F.col("kept_hash").alias("kept_sha256"))


def toxicity_model(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model learned from the labels outside the held-out third."""
    return fit_toxicity(documents, labels.where(fold("doc_id", 3) != 1))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document; one third of the labels is held out from learning."""
    documents = table(spark, root, "documents")
    model = toxicity_model(documents, table(spark, root, "labels"))
    score = F.col("toxicity.score")
    return score_toxicity(documents.select("doc_id", "text"), model).select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), score.alias("score"), F.when(score >= TOXIC_FROM, 1).otherwise(0).alias("predicted"),
    )


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words a weighted mix takes of every document, in the order of first use."""
    placed = place_documents(table(spark, root, "documents").select("doc_id", "text", "source"))
    rows = placed.select("doc_id", "mix.size", "mix.source_size", "mix.target", "mix.taken", F.get("mix.positions", F.lit(0)).alias("first_position"))
    # Documents that are not taken have no position; their ids spread them over the ranges.
    return written(rows, "mixed-documents").repartitionByRange("first_position", "doc_id").sortWithinPartitions("first_position", "doc_id")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the labelled ones outside the held-out quarter."""
    documents = table(spark, root, "documents").select("doc_id", "text", "lang")
    filters = fit_languages(documents.where(fold("doc_id", 4) != 2))
    return predict_languages(documents.select("doc_id", "text"), filters).select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), F.col("language.name").alias("lang_pred"), F.col("language.score").alias("score"),
    )


def language_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest collocations of each language, among phrases that occur 30 times or more."""
    return score_phrases(frequent_phrases(table(spark, root, "documents"), least=30), top=2000)


def document_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """A learned quality score for every document; one quarter of the labels is held out from learning."""
    documents = table(spark, root, "documents").select("doc_id", "text")
    learned = fold("doc_id", 4) != 2
    trusted = table(spark, root, "labels").where(learned & (F.col("quality") == 1)).select("doc_id")
    model = fit_quality(documents.where(learned), trusted)
    return score_quality(documents, model, into="score").select(
        "doc_id", (~learned).alias("held_out"), "score", F.when(F.col("score") >= GOOD_FROM, 1).otherwise(0).alias("predicted"),
    )
