"""Predefined queries that run each job against a directory of exported tables.

Each subpackage has a ``queries`` module of functions ``(spark, folder) -> DataFrame``. They show
how the library's components fit together, and they write only to the run's scratch directory.
If a result can be expressed in SQL, an adjacent ``.sql`` file named after the query holds the
DuckDB equivalent.
"""
