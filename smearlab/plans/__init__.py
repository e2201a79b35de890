"""Predefined queries over the lab's tables.

Each query takes a SparkSession and the data directory and returns a DataFrame. Queries that write data also take an
``output`` directory, which defaults to a unique path under ``spark.checkpoint.dir``. The ``*_sql`` modules provide
reference implementations in DuckDB SQL that the tests compare the queries against.
"""
