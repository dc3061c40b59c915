"""Helpers for writing the package's reference SQL.

Several operators carry a reference statement in DuckDB's dialect, written
directly over the raw tables (registered as views under their table names).
Tests run it next to the Spark operator and compare the results. The
statements are assembled from named common table expressions so that each
stage can be read on its own.
"""

from __future__ import annotations


def nn(expr: str) -> str:
    """``expr`` with NaN turned into NULL."""
    return f"(CASE WHEN isnan({expr}) THEN NULL ELSE {expr} END)"


def with_ctes(ctes: list[tuple[str, str]], final: str) -> str:
    """``WITH name AS (body), ... final``; later bodies may use earlier names."""
    seen: dict[str, str] = {}
    for name, body in ctes:
        seen.setdefault(name, body)
    parts = ",\n".join(f"{name} AS (\n{body}\n)" for name, body in seen.items())
    return f"WITH {parts}\n{final}"
