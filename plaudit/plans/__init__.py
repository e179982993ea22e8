"""Batch jobs. Each takes a SparkSession and an input directory and returns a DataFrame.

Jobs that persist output take an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each ``*_sql`` module holds DuckDB reference queries that reproduce the
exact results of the corresponding Spark module.
"""
