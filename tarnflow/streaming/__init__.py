"""Structured Streaming jobs. Each sink has its own checkpoint and resumes from it on restart."""
