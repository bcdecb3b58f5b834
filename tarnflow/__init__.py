"""Batch and streaming analytics for water chemistry samples, on Apache Spark."""

__version__ = "0.1.0"
