"""Helpers shared by the corpus operators: column shielding and written stages."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.session import remove_scratch, scratch_path

#: Drops the shuffle files of a query when it ends, not when the driver next collects garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_passing: ContextVar[list[str] | None] = ContextVar("_passing", default=None)

#: Words are runs of anything but the six ASCII white-space characters.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE_PATTERN = r"[\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\f\r"


def shield(df: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """``df`` with every column renamed, and the new name of each old one.

    Operators add working columns next to the caller's; renaming first keeps
    any column of the caller from clashing with them.
    """
    names = {name: f"_given_{i}" for i, name in enumerate(df.columns)}
    return df.toDF(*names.values()), names


def unshield(names: dict[str, str], **replaced: Column) -> list[Column]:
    """The caller's columns under their own names, some replaced by a new value."""
    return [replaced.get(old, F.col(new)).alias(old) for old, new in names.items()]


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """Removes the tables that :func:`written` makes inside the block when it ends, but for lasting ones."""
    outer = _passing.set([])
    try:
        yield
    finally:
        for path in _passing.get():
            remove_scratch(spark, path)
        _passing.reset(outer)


def written(df: DataFrame, name: str, lasting: bool = False) -> DataFrame:
    """``df`` written to the shared scratch folder and read back.

    This cuts the lineage: the rows survive the loss of any executor and are
    not computed again by each use. So the shuffle files behind them can go at once.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    if _passing.get() is not None and not lasting:
        _passing.get().append(path)
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def words_of(text: Column) -> Column:
    """The words of a text as an array; empty for a null text or one without words."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE_PATTERN))


def n_words(text: Column) -> Column:
    """Number of words of a text, 0 for null."""
    return F.size(words_of(text)).cast("long")
