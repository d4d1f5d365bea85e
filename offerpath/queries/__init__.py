"""Predefined queries over a folder of the shop's Parquet tables.

Each query is a function of ``(spark, sf_dir)`` that returns a DataFrame. Queries that run a job
give it a new folder under ``spark.checkpoint.dir``. Where a query can be expressed in SQL, the
equivalent DuckDB statement is defined next to it as ``<NAME>_SQL`` and the tests compare results.
"""
