"""Batch jobs and reports, one module per subject area.

Each module exposes up to three kinds of function: DataFrame transformations, jobs that take input
and output paths, and named queries that take `(spark, data_dir)` and run a transformation or job
on the tables in a data directory. The `sql` directory contains DuckDB SQL reference
implementations of most named queries, which the tests compare against.
"""
