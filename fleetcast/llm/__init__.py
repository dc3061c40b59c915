"""Operators that prepare text corpora, pages and vectors for model training.

Each module holds one operator; :mod:`fleetcast.llm.queries` applies them to
the tables of a folder. Nothing else in the package imports this subpackage.
"""
