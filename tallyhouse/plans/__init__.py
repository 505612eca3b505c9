"""Lakehouse tables and the jobs that build them, with one package per subject area.

In each package, `jobs.py` defines job entry points that take `(spark, data_dir)`. The other modules
contain the transformations on DataFrames and stored tables. Each `.sql` file is a DuckDB reference
query that the tests compare a job's output against.
"""
