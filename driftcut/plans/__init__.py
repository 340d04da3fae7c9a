"""Predefined queries over a directory of Parquet tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that also write tables
take a third argument, ``results_dir``, which defaults to a new subdirectory of the shared directory.
Each ``*_sql`` module holds the DuckDB reference SQL used to test the corresponding query module.
"""
