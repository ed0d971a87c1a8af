"""Query entry points: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is a folder holding ``ratings.parquet``, ``movies.parquet``,
``viewers.parquet``, ``genres.parquet`` and ``landing_lines.parquet``.  Where
a query's result can be stated in SQL, the module beside it carries that SQL
as a constant (``<NAME>_SQL``) over views with the same table names; the tests
run it in DuckDB and compare.
"""
