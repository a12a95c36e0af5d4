"""Batch jobs. Each takes a SparkSession and a data directory, and returns a DataFrame.

A job that publishes tables also takes ``output``, the root of a ``matchform.sources.store.Store``.
Most modules have a companion ``*_sql`` module with a reference implementation in DuckDB SQL, which
the tests compare the job results against.
"""
