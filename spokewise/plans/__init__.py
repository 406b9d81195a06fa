"""Predefined queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Most queries have a matching ``_SQL`` constant: a DuckDB reference implementation, written for clarity
rather than scale, that the tests check the query against. Queries that run a job write its tables to
a new directory under ``spark.checkpoint.dir`` and report on the stored output.
"""
