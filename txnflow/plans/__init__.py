"""Predefined queries. Each takes a SparkSession and a data directory and returns a DataFrame.

A query that wraps a job runs it against a scratch output store and returns the output. Each module has a
companion ``*_sql`` module with equivalent DuckDB SQL, which the tests use as a reference.
"""
