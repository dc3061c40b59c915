"""Delivered trace archives: gzip-compressed tar files each holding one CSV member.

Unpacking is the only step Spark cannot express, so it runs in Python on
Arrow batches (``mapInArrow``), one archive at a time and in memory; nothing
is extracted to disk. Each archive is decompressed once to check that it
reads to the end, then again to stream its lines out in bounded batches,
so a truncated archive yields no lines at all and memory stays bounded by
the batch size rather than the member size.

Splitting lines into fields, recognising null tokens, validating numbers and
casting to the declared schema are Spark column expressions.
"""

from __future__ import annotations

import gzip
import io
import posixpath
import sys
import tarfile
import zlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcast.sources.trace_tables import TABLE_COLUMNS

# Field values read as missing, exact and case-sensitive.
NULL_TOKENS = ["", "NA", "NaN", "nan", "null", "None", "N/A"]

# A numeric field must be a plain decimal number.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# A comma and the field after it: either wrapped in double quotes, with doubled
# quotes inside, or anything up to the next comma. Matching never backtracks into
# a field, so its cost grows with the length of the line.
FIELD_PATTERN = ',("[^"]*+(?:""[^"]*+)*+"(?=,|$)|[^,]*+)'

UNPACKED_SCHEMA = pa.schema([
    ("path", pa.string()),
    ("member", pa.string()),
    ("line_no", pa.int64()),
    ("line", pa.string()),
    ("lines", pa.int64()),
    ("status", pa.string()),
])
UNPACKED_DDL = "path string, member string, line_no bigint, line string, lines bigint, status string"

_BATCH_LINES = 50_000

# The unpacking functions run in Python workers; shipping them by value
# means executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _member_lines(fileobj) -> Iterator[str]:
    """Lines of a member: LF or CR LF ends; no line after a final line end."""
    for raw in fileobj:
        if raw.endswith(b"\r\n"):
            raw = raw[:-2]
        elif raw.endswith(b"\n"):
            raw = raw[:-1]
        yield raw.decode("utf-8")


def _members(content: bytes) -> Iterator[tuple[str, io.BufferedIOBase]]:
    """Name and content of each file in an archive; raises when any part of the archive is damaged."""
    with gzip.GzipFile(fileobj=io.BytesIO(content)) as unzipped:
        with tarfile.open(fileobj=unzipped, mode="r|") as tar:
            for member in tar:
                if member.isfile():
                    yield member.name, tar.extractfile(member)
        # The checksum and length stand at the end, which the tar reader does not reach.
        while unzipped.read(1 << 20):
            pass


def _count_members(content: bytes) -> list[tuple[str, int]]:
    """Member names and line counts; raises when the archive is damaged or holds no file."""
    counts = [(name, sum(1 for _ in _member_lines(file))) for name, file in _members(content)]
    if not counts:
        raise ValueError("archive has no member")
    return counts


def _unpack_one(path: str, content: bytes | None, table: str | None) -> Iterator[dict]:
    try:
        if content is None:
            raise ValueError("archive has no content")
        counts = _count_members(content)
    except (tarfile.TarError, EOFError, OSError, UnicodeDecodeError, ValueError, zlib.error):
        yield {"path": path, "member": None, "line_no": None, "line": None, "lines": None, "status": "unreadable"}
        return
    for name, n in counts:
        yield {"path": path, "member": name, "line_no": None, "line": None, "lines": n, "status": "landed"}
    if table and all(posixpath.basename(name) != f"{table}.csv" for name, _ in counts):
        return
    for name, file in _members(content):
        for no, line in enumerate(_member_lines(file), start=1):
            yield {"path": path, "member": name, "line_no": no, "line": line, "lines": None, "status": None}


def _unpack_batches(batches: Iterator[pa.RecordBatch], table: str | None = None) -> Iterator[pa.RecordBatch]:
    buffer: list[dict] = []
    for batch in batches:
        paths = batch.column("path").to_pylist()
        contents = batch.column("content")
        for i, path in enumerate(paths):
            content = contents[i].as_py()
            for row in _unpack_one(path, content, table):
                buffer.append(row)
                if len(buffer) >= _BATCH_LINES:
                    yield pa.RecordBatch.from_pylist(buffer, schema=UNPACKED_SCHEMA)
                    buffer = []
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema=UNPACKED_SCHEMA)


def unpack_archives(archives: DataFrame, table: str | None = None) -> DataFrame:
    """Summary and line rows of every archive (columns: path, content).

    With ``table``, archives without a member of that raw table give no line rows.

    Summary rows (``line_no`` NULL) carry the member, its line count and
    status ``landed``, or status ``unreadable`` with no member. Line rows
    carry member, 1-based ``line_no`` and the line text without its end.
    """
    # Spreads archives over tasks: decompression is the costly step.
    return archives.select("path", "content").repartition(F.col("path")).mapInArrow(
        partial(_unpack_batches, table=table), UNPACKED_DDL
    )


def member_lines(unpacked: DataFrame) -> DataFrame:
    """Line rows: path, member, line_no, line."""
    return unpacked.where(F.col("line_no").isNotNull()).select("path", "member", "line_no", "line")


def archive_summaries(unpacked: DataFrame) -> DataFrame:
    """One row per archive member, or per unreadable archive: path, table_name, lines, status."""
    return unpacked.where(F.col("line_no").isNull()).select(
        "path",
        table_of_member(F.col("member")).alias("table_name"),
        "lines",
        "status",
    )


def table_of_member(member: Column) -> Column:
    """The raw table a member belongs to: its file name without ``.csv``."""
    return F.regexp_replace(F.element_at(F.split(member, "/"), -1), r"\.csv$", "")


def split_fields(lines: DataFrame) -> DataFrame:
    """Adds ``fields``: the line split on unquoted commas, quotes removed."""
    text = F.regexp_replace(F.col("line"), "\r$", "")
    raw = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD_PATTERN), F.lit(1))
    fields = F.transform(raw, _unquote)
    return lines.select("*", fields.alias("fields"))


def _unquote(f: Column) -> Column:
    """A field without its wrapping double quotes; doubled quotes inside become one."""
    quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
    inner = F.regexp_replace(F.substring(f, F.lit(2), F.length(f) - 2), '""', '"')
    return F.when(quoted, inner).otherwise(f)


def _is_null_token(c: Column) -> Column:
    return c.isin(*NULL_TOKENS)


def _reason(table: str) -> Column:
    """Why the ``fields`` of a line do not fit a raw table: ``field_count``, ``bad_number``, or NULL."""
    spec = TABLE_COLUMNS[table]
    bad_number = F.lit(False)
    for i, (_, kind) in enumerate(spec):
        if kind == "double":
            v = F.get("fields", i)
            bad_number = bad_number | ~(_is_null_token(v) | v.rlike(DECIMAL_PATTERN))
    return F.when(F.size("fields") != len(spec), F.lit("field_count")).when(bad_number, F.lit("bad_number"))


def classify(lines: DataFrame, table: str) -> DataFrame:
    """Split and check the lines of one raw table's members.

    Adds ``fields`` and ``reason``: NULL for an accepted line, else
    ``field_count`` or ``bad_number``.
    """
    return split_fields(lines).select("*", _reason(table).alias("reason"))


def classify_all(lines: DataFrame) -> DataFrame:
    """The lines of every raw table's members, split and checked in one pass, with their ``table_name``."""
    named = split_fields(lines.withColumn("table_name", table_of_member(F.col("member"))).where(F.col("table_name").isin(*TABLE_COLUMNS)))
    return named.select("*", F.coalesce(*(F.when(F.col("table_name") == t, _reason(t)) for t in TABLE_COLUMNS)).alias("reason"))


def typed_rows(classified: DataFrame, table: str) -> DataFrame:
    """Accepted lines as typed rows: source_path, line_no, then the table's columns."""
    fields = F.col("fields")
    cols = []
    for i, (name, kind) in enumerate(TABLE_COLUMNS[table]):
        v = F.get(fields, i)
        cols.append(F.when(~_is_null_token(v), v.cast(kind) if kind != "string" else v).alias(name))
    return classified.where(F.col("reason").isNull()).select(
        F.col("path").alias("source_path"), F.col("line_no").cast("bigint").alias("line_no"), *cols
    )


def rejected_rows(classified: DataFrame, table: str | None = None) -> DataFrame:
    """Rejected lines: path, table_name, line_no, reason, line. ``table`` names the table where no column does."""
    name = F.lit(table) if table else F.col("table_name")
    return classified.where(F.col("reason").isNotNull()).select(
        "path", name.alias("table_name"), F.col("line_no").cast("bigint").alias("line_no"), "reason", "line"
    )


def lines_of_table(lines: DataFrame, table: str) -> DataFrame:
    """Line rows whose member belongs to ``table``."""
    return lines.where(table_of_member(F.col("member")) == F.lit(table))


def relative_path(full: Column, root: str) -> Column:
    """A file URI or path with the folder ``root`` removed from its front."""
    prefix = posixpath.normpath(root.replace("file:", "")).rstrip("/") + "/"
    bare = F.regexp_replace(full, "^file:(//)?", "")
    return F.when(bare.startswith(prefix), F.substring(bare, len(prefix) + 1, 1 << 30)).otherwise(bare)
