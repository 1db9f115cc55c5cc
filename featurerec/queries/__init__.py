"""Predefined queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that write tables use a new directory under ``spark.checkpoint.dir``. The ``*_SQL`` constant next to a
query is a brute-force reference implementation in DuckDB SQL, which the tests compare its results against.
"""
