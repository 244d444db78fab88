"""Predefined reports and job runs over a directory of Parquet tables.

Every public function takes ``(spark, data_dir)`` and returns a DataFrame. Plans never write to
``data_dir``: those that run a job use a new scratch directory under ``spark.checkpoint.dir``.

Each ``*_sql`` module holds the DuckDB reference queries that tests compare its sibling module against.
"""
