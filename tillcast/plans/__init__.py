"""Prebuilt jobs that run on a directory of raw retail tables.

Every job takes ``(spark, data_dir)`` as its first arguments and returns a DataFrame. Configurable jobs also
accept ``settings``. Jobs that write output accept ``output_dir``, which defaults to a new directory
under ``spark.checkpoint.dir``.

Each ``x_sql`` module contains the DuckDB reference queries that the tests use to verify the jobs in module ``x``.
"""
