"""Spark jobs, organized into one package per subject area.

Each job takes a SparkSession and the source table directory, and returns its result as a DataFrame.
Jobs that write tables also take ``warehouse_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each package's ``sql`` module holds the equivalent DuckDB queries.
"""
