"""Predefined queries: each takes a SparkSession and an input folder or ``Site``, and returns a DataFrame.

A query that needs stored tables builds them in its own temporary warehouse. Each module has a matching
``_sql`` module with equivalent DuckDB SQL, which the tests use as the reference implementation.
"""
