"""Corpus deduplication: remove near-duplicate documents and duplicate passages."""
