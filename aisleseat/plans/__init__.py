"""Predefined queries over a directory of the standard tables.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that write
tables, models or reports also accept an output directory, ``store``. If it is omitted, they write
to a temporary directory that exists for the lifetime of the application.

Where a query can be expressed in plain SQL, a sibling ``*_sql`` module provides a DuckDB reference
implementation, and the tests compare the two results.
"""
