"""Batch jobs over the registry.

Each module contains DataFrame transformations, and jobs that take ``(spark, tables_dir)`` and
apply those transformations to the stored tables. Each ``x_sql`` module reimplements the jobs of
module ``x`` in DuckDB SQL; the tests check that both produce the same results.
"""
