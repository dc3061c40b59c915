"""The corpus queries on a small set of tables: columns, folds and thresholds."""

import zlib

import duckdb

from fleetcast.llm import queries
from helpers import data_root


def test_quality_scores_hold_out_a_quarter(spark):
    root = data_root("sf0.01")
    rows = queries.document_quality_scores(spark, root).collect()
    ids = [i for (i,) in duckdb.sql(f"SELECT doc_id FROM '{root}/documents.parquet'").fetchall()]
    assert sorted(r.doc_id for r in rows) == sorted(ids)
    for r in rows:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2)
        assert 0 <= r.score <= 1 and r.predicted == (r.score >= 0.7)
    labels = dict(duckdb.sql(f"SELECT doc_id, quality FROM '{root}/labels.parquet'").fetchall())
    held_out = [(r.score, labels[r.doc_id]) for r in rows if r.held_out and r.doc_id in labels]
    good, bad = ([s for s, q in held_out if q == k] for k in (1, 0))
    pairs = [(g > b) + (g == b) / 2 for g in good for b in bad]
    assert sum(pairs) / len(pairs) > 0.95


def test_phrases_are_ranked_per_language(spark):
    rows = queries.language_phrases(spark, data_root("sf0.01")).orderBy("lang", "rank").collect()
    assert rows and list(rows[0].asDict()) == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    for before, r in zip([None, *rows], rows):
        first = before is None or before.lang != r.lang
        assert r["rank"] == (1 if first else before["rank"] + 1) and r.a >= 30 and r.score == 2_000_000 * r.a // (r.l + r.r)
        assert first or (-before.score, -before.a, before.phrase.encode()) < (-r.score, -r.a, r.phrase.encode())
