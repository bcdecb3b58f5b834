"""Predefined queries over a data directory: each takes ``(spark, data_dir)``, returns a DataFrame.

A ``*_SQL`` constant next to a query holds the equivalent DuckDB SQL, written for readability
rather than performance. The tests compare the two results.
"""
