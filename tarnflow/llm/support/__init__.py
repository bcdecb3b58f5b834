"""Shared helpers for corpus operators: word arrays, bounded batches, joins and temporary files."""
