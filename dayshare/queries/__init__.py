"""Predefined queries and jobs. Each takes a SparkSession and an input directory, and returns a DataFrame.

Jobs that write tables take an ``out`` directory, which defaults to a new directory under
``spark.checkpoint.dir``. Each module has a matching ``MODULE_sql`` with reference SQL for DuckDB,
written for clarity rather than scale. The tests compare each query against its reference SQL.
"""
