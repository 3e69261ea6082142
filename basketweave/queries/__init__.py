"""Predefined queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that write files use a new directory under ``spark.checkpoint.dir``; call the underlying job
to choose the output path. Each ``<name>_sql`` module holds DuckDB reference SQL for testing ``<name>``.
"""
