"""Predefined reports and jobs. Each takes a SparkSession and a folder of Parquet tables.

Most functions have a ``<NAME>_SQL`` constant with the equivalent DuckDB query, and the tests
compare the two results. Jobs that write output do so in a new folder under
``spark.checkpoint.dir``.
"""
