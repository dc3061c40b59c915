"""Archive unpacking and CSV parsing against a plain-Python reading of the same bytes."""

import csv
import datetime as dt
import gzip
import io
import re
import tarfile

import duckdb
import pytest
from pyspark.sql import functions as F

from fleetcast.plans import landing
from fleetcast.session import scratch_path
from fleetcast.sources import archives as arc
from fleetcast.sources.trace_tables import TABLE_COLUMNS
from helpers import data_root, odd_root

NULLS = {"", "NA", "NaN", "nan", "null", "None", "N/A"}
DECIMAL = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)")


def expected_from_bytes(archives):
    """Lines, accepted rows, rejected lines and report, read with tarfile and csv."""
    lines, parsed, rejected, report = [], {t: [] for t in TABLE_COLUMNS}, [], {}
    for path, content in archives:
        try:
            with tarfile.open(fileobj=io.BytesIO(content), mode="r:gz") as tar:
                members = [(m.name, tar.extractfile(m).read().decode()) for m in tar.getmembers() if m.isfile()]
        except (tarfile.TarError, EOFError, OSError):
            report[path] = (None, None, None, None, "unreadable")
            continue
        for name, text in members:
            table = name.rsplit("/", 1)[-1][:-4]
            spec = TABLE_COLUMNS[table]
            rows = text.split("\n")
            if rows and rows[-1] == "":
                rows = rows[:-1]
            rows = [r[:-1] if r.endswith("\r") else r for r in rows]
            ok = 0
            for no, line in enumerate(rows, 1):
                lines.append((path, name, no, line))
                fields = next(csv.reader([line])) if line else [""]
                if len(fields) != len(spec):
                    rejected.append((path, table, no, "field_count", line))
                elif any(k == "double" and not (v in NULLS or DECIMAL.fullmatch(v)) for (_, k), v in zip(spec, fields)):
                    rejected.append((path, table, no, "bad_number", line))
                else:
                    ok += 1
                    parsed[table].append((path, no) + tuple(
                        None if v in NULLS else (float(v) if k == "double" else v) for (_, k), v in zip(spec, fields)))
            report[path] = (table, len(rows), ok, len(rows) - ok, "landed")
    return lines, parsed, rejected, report


def archive_table(spark, archives):
    rows = [(p, dt.datetime(2026, 4, 1), len(c), c) for p, c in archives]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, length bigint, content binary")


def make_archive(member: str, text: bytes) -> bytes:
    buf = io.BytesIO()
    with tarfile.open(fileobj=buf, mode="w:gz") as tar:
        info = tarfile.TarInfo(member)
        info.size = len(text)
        tar.addfile(info, io.BytesIO(text))
    return buf.getvalue()


def made_up_archives():
    # Made-up deliveries: CRLF ends, quoted fields with commas, every null
    # token, too few and too many fields, text in a numeric field, no final
    # newline, an empty line in the middle, and a truncated archive.
    jobs = (b'j1,i1,u1,Terminated,1.0,2.0\r\n"j,2",i2,"u ""x""",Failed,NA,NaN\r\n'
            b"j3,i3,u3,Running,nan,null\r\n\r\nj4,i4,u4\r\nj5,i5,u5,Waiting,#REF!,3\r\n"
            b"j6,i6,None,N/A,.5,-7.\r\nj7,i7,u7,Failed,1,2,3")
    machines = b"m1,T4,9600.0,256.0,2.0\nm2,,None,NA,\n"
    good = make_archive("job_table.csv", jobs)
    return [
        ("landing/job_table/a.tar.gz", good),
        ("landing/machine_spec/b.tar.gz", make_archive("machine_spec.csv", machines)),
        ("landing/job_table/broken.tar.gz", good[: len(good) // 2]),
        ("landing/job_table/not-gzip.tar.gz", gzip.compress(b"plain text")[:5]),
    ]


def _sorted(rows):
    return sorted(tuple(r) for r in rows)


def check_all(spark, archives, df):
    lines, parsed, rejected, report = expected_from_bytes(archives)
    unpacked = arc.unpack_archives(df)
    member_lines = arc.member_lines(unpacked)
    assert _sorted(member_lines.collect()) == sorted(lines)
    for table in TABLE_COLUMNS:
        assert _sorted(landing.parsed_table(member_lines, table).collect()) == sorted(parsed[table]), table
    assert _sorted(landing.all_rejected(member_lines).collect()) == sorted(rejected)
    got = {r.path: (r.table_name, r.lines, r.parsed_rows, r.rejected_rows, r.status)
           for r in landing.landing_report(unpacked).collect()}
    assert got == report


def test_made_up_archives(spark):
    archives = made_up_archives()
    check_all(spark, archives, archive_table(spark, archives))


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_delivered_archives(spark, where):
    root = data_root(where) if where != "odd" else odd_root()
    archives = duckdb.sql(f"SELECT path, content FROM '{root}/trace_archives.parquet'").fetchall()
    check_all(spark, archives, landing.read_archives(spark, root))


def test_landing_job_lands_each_table_once(spark):
    archives = made_up_archives()
    df = archive_table(spark, archives)
    out = scratch_path(spark, "landing-test")
    report, outcome = landing.land_archives(spark, df, out)
    assert outcome["job_table"] == "landed"
    assert report.where(F.col("status") == "unreadable").count() == 2
    first = landing.read_landed(spark, out, "trace_jobs").count()
    _, again = landing.land_archives(spark, df, out)
    assert again["job_table"] == "already_landed"
    assert landing.read_landed(spark, out, "trace_jobs").count() == first
    rejected = landing.read_landed(spark, out, "rejected_lines")
    assert {r.reason for r in rejected.collect()} == {"field_count", "bad_number"}


def _archive(lines: bytes, name: str = "job_table.csv") -> bytes:
    packed = io.BytesIO()
    with tarfile.open(fileobj=packed, mode="w:gz") as tar:
        member = tarfile.TarInfo(name)
        member.size = len(lines)
        tar.addfile(member, io.BytesIO(lines))
    return packed.getvalue()


def _made_up_jobs(first: int, count: int) -> bytes:
    # Made-up job lines.
    return b"".join(b"j%d,i%d,u%d,Failed,1,2\n" % (i, i, i * 7919) for i in range(first, first + count))


def test_damaged_and_empty_archives_are_unreadable(spark):
    whole = _archive(_made_up_jobs(0, 3000))
    flipped = bytearray(whole)
    flipped[len(whole) // 2] ^= 1
    empty = io.BytesIO()
    tarfile.open(fileobj=empty, mode="w:gz").close()
    archives = [("whole", whole), ("flipped", bytes(flipped)), ("short", whole[:-1]), ("empty", empty.getvalue())]
    df = spark.createDataFrame(archives, "path string, content binary")
    report = {r.path: (r.status, r.lines) for r in landing.landing_report(arc.unpack_archives(df)).collect()}
    assert report == {"whole": ("landed", 3000), "flipped": ("unreadable", None), "short": ("unreadable", None), "empty": ("unreadable", None)}


def test_quotes_inside_fields(spark):
    # Made-up lines: a stray quote, doubled quotes, and very many quotes.
    lines = ['j1,i1,u"1,Failed,1,2', 'j2,"i,""2""",u,Failed,1,2', 'j3,"' + '""' * 50_000 + '",u,Failed,1,2']
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    fields = [r.fields for r in arc.split_fields(df).collect()]
    assert [len(f) for f in fields] == [6, 6, 6]
    assert fields[0][2] == 'u"1' and fields[1][1] == 'i,"2"' and fields[2][1] == '"' * 50_000


def test_later_deliveries_are_appended(spark):
    out = scratch_path(spark, "landing-test")
    one = spark.createDataFrame([("a", _archive(_made_up_jobs(0, 5)))], "path string, content binary")
    two = spark.createDataFrame([("b", _archive(_made_up_jobs(5, 3)))], "path string, content binary")
    landing.land_archives(spark, one, out)
    report, outcome = landing.land_archives(spark, one.unionByName(two), out)
    assert outcome["job_table"] == "landed"
    assert sorted((r.path, r.parsed_rows) for r in report.collect()) == [("a", 5), ("b", 3)]
    assert landing.read_landed(spark, out, "trace_jobs").count() == 8


def test_plain_csv_files_use_the_same_rules(spark, tmp_path):
    from fleetcast.sources.csv_files import read_trace_csv, rejected_csv_lines

    # Made-up job lines: null tokens, a quoted comma, a short line and text in a number.
    (tmp_path / "jobs.csv").write_bytes(
        b'j1,i1,u1,Terminated,NA,2.5\r\n"j,2",i2,,Failed,NaN,\r\nj3,i3\r\nj4,i4,u4,Waiting,#REF!,1\r\n'
    )
    rows = sorted(tuple(r) for r in read_trace_csv(spark, str(tmp_path / "jobs.csv"), "job_table").collect())
    assert rows == [("j,2", "i2", None, "Failed", None, None), ("j1", "i1", "u1", "Terminated", None, 2.5)]
    reasons = sorted(r.reason for r in rejected_csv_lines(spark, str(tmp_path / "jobs.csv"), "job_table").collect())
    assert reasons == ["bad_number", "field_count"]


def test_select_pool_rejects_an_empty_pool(spark):
    from fleetcast.operators.cost import pools, select_pool

    df = spark.createDataFrame([("V100", 1.0), ("T4", 2.0)], "gpu_type string, x double")
    assert select_pool(df, "T4").count() == 1
    assert [r.gpu_type for r in pools(df).collect()] == ["T4", "V100"]
    with pytest.raises(ValueError):
        select_pool(df, "P100")


def test_rejected_lines_of_a_failed_table_are_stored_once(spark, monkeypatch):
    # Made-up deliveries: one bad job line, and a table that can't be written at first.
    archives = spark.createDataFrame([("a", _archive(b"j1,i1\nj2,i2,u2,Failed,1,2\n")), ("b", _archive(b"m1,T4,1,1,2\n", "machine_spec.csv"))], "path string, content binary")
    out, parsed = scratch_path(spark, "landing-test"), landing.parsed_table

    def broken(lines, table):
        if table == "job_table":
            raise OSError("made up")
        return parsed(lines, table)

    monkeypatch.setattr(landing, "parsed_table", broken)
    report, outcome = landing.land_archives(spark, archives, out)
    assert outcome["job_table"].startswith("failed") and outcome["machine_spec"] == "landed"
    assert {r.path: r.status for r in report.collect()} == {"a": "failed", "b": "landed"}
    monkeypatch.setattr(landing, "parsed_table", parsed)
    again = {r.path: tuple(r)[1:] for r in landing.land_delivery(spark, archives, out).collect()}
    assert again == {"a": ("landed", "job_table", 1, 1), "b": ("already_landed", "machine_spec", 0, 1)}
    assert landing.read_landed(spark, out, "rejected_lines").count() == 1


def test_repeated_deliveries_add_nothing(spark):
    whole = _archive(_made_up_jobs(0, 5))
    one = spark.createDataFrame([("a", whole), ("bad", whole[:40])], "path string, content binary")
    both = one.unionByName(spark.createDataFrame([("b", _archive(_made_up_jobs(5, 3)))], "path string, content binary"))
    out = scratch_path(spark, "landing-test")
    reports = [landing.land_delivery(spark, delivery, out) for delivery in (one, both, both)]
    found = [{r.path: tuple(r)[1:] for r in report.collect()} for report in reports]
    bad = ("unreadable", None, 0, None)
    assert found == [
        {"a": ("landed", "job_table", 5, 5), "bad": bad},
        {"a": ("already_landed", "job_table", 0, 8), "b": ("landed", "job_table", 3, 8), "bad": bad},
        {"a": ("already_landed", "job_table", 0, 8), "b": ("already_landed", "job_table", 0, 8), "bad": bad},
    ]


def test_features_from_a_delivery_equal_those_of_its_tables(spark):
    from fleetcast.plans.features import FeaturePipeline
    from fleetcast.sources.trace_tables import TRACE_ORDER, TraceTables, clean
    from helpers import assert_same_rows, epoch_timestamps

    root = data_root("sf0.1")
    archives = landing.read_archives(spark, root)
    tables = TraceTables(*(clean(landing.delivered_table(spark, root, t), t) for t in TRACE_ORDER))
    expected = epoch_timestamps(FeaturePipeline(tables).features).toPandas()
    assert len(expected)
    # Another order, other partitions and one more unreadable archive change nothing.
    more = archives.select("path", "content").unionByName(spark.createDataFrame([("zz", b"not an archive")], "path string, content binary"))
    assert_same_rows(landing.feature_table_from_archives(spark, more.repartition(3), scratch_path(spark, "landing-test")), expected)
    only_bad = more.where("path = 'zz'")
    assert landing.feature_table_from_archives(spark, only_bad, scratch_path(spark, "landing-test")).count() == 0
