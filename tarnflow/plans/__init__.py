"""Batch jobs that read input paths, apply operators and write the results."""
