"""Removal of lines that a site repeats across its pages.

For each host, the pages that contain a line are divided by the host's pages;
lines above ``ratio`` are boilerplate and are dropped from every page of that
host. Pages with the same text count once on both sides of the division, so
an article that was copied many times does not turn into boilerplate.

Lines are compared without surrounding white space. A line must also stand on
``min_pages`` different pages, however few the host has: on a small host, the
lines of a single page are above any ratio. A null host is a host of its own. Null texts stay
null, texts without boilerplate stay as they are, and lines without a word are
never dropped for being frequent. Lines and texts are told apart by 64-bit
hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcast.llm.frames import SPACES, shield, unshield, written

RATIO = 0.1
#: Different pages that must hold a line before it counts as repeated.
MIN_PAGES = 3
#: Parts that the pages of one host are dealt to, so that no task gets a large host whole.
SALTS = 64


def line_key(line: Column) -> Column:
    """What two lines must share to be the same line."""
    return F.xxhash64(F.btrim(line, F.lit(SPACES)))


def frequent_lines(docs: DataFrame, host: str = "source", text: str = "text", ratio: float = RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """Per host, the keys of its boilerplate lines as an array.

    A host's lines above ``ratio`` are at most (lines of a page) / ``ratio``,
    so the array does not grow with the number of pages.
    """
    lines = F.filter(F.split(F.col(text), "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    pages = docs.where(F.col(text).isNotNull()).select(F.col(host).alias("host"), F.xxhash64(text).alias("body"), F.array_distinct(F.transform(lines, line_key)).alias("lines"))
    pages = pages.groupBy("host", "body").agg(F.first("lines").alias("lines"))
    # The null line stands for the page itself and counts the host's pages.
    counts = pages.select("host", F.explode(F.concat("lines", F.array(F.lit(None).cast("long")))).alias("line")).groupBy("host", "line").agg(F.count("*").alias("pages"))
    counts = written(counts.where(F.col("line").isNull() | (F.col("pages") >= min_pages)), "line-counts")
    totals = counts.where("line is null").select(F.col("host").alias("of"), F.col("pages").alias("total"))
    frequent = counts.where("line is not null").join(totals, F.col("host").eqNullSafe(F.col("of"))).where(F.col("pages") > ratio * F.col("total"))
    return frequent.groupBy("host").agg(F.array_sort(F.collect_list("line")).alias("frequent"))


def drop_site_lines(docs: DataFrame, host: str = "source", text: str = "text", ratio: float = RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """All columns of ``docs``, the text without boilerplate lines, and ``lines_dropped``."""
    frequent = written(frequent_lines(docs, host, text, ratio, min_pages), "frequent-lines")
    frequent = frequent.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    rows, names = shield(docs)
    body = F.col(names[text])
    rows = rows.withColumn("salt", F.pmod(F.xxhash64(body), F.lit(SALTS)).cast("int"))
    joined = rows.join(frequent, F.col(names[host]).eqNullSafe(F.col("host")) & (rows.salt == frequent.salt), "left")
    kept = F.filter(F.split(body, "\n"), lambda x: ~F.array_contains("frequent", line_key(x)))
    joined = joined.select(*names.values(), F.when(F.col("frequent").isNotNull(), kept).alias("kept_lines"))
    dropped = F.coalesce(F.size(F.split(body, "\n")) - F.size("kept_lines"), F.lit(0))
    dropped = F.when(F.col("kept_lines").isNull(), 0).otherwise(dropped)
    cleaned = F.when(dropped > 0, F.array_join("kept_lines", "\n")).otherwise(body)
    return joined.select(*unshield(names, **{text: cleaned}), dropped.cast("long").alias("lines_dropped"))
