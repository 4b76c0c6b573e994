"""Batch jobs.

Every job takes a Spark session and ``data_dir``, the directory of its input tables, and returns
its main result. Jobs that write output also take ``out_dir``, which defaults to a new directory
under ``spark.checkpoint.dir``.

Each module has a companion ``*_sql`` module with equivalent DuckDB queries. The tests compare the
jobs against these independent reference implementations.
"""
