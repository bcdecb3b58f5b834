"""Document quality filtering based on text statistics."""
