"""Predefined queries over a directory of Parquet tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Queries that need stores create them in a new
scratch directory. Where a result can be expressed in SQL, the DuckDB equivalent is defined next to the query.
"""
