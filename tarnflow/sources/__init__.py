"""Data sources and sinks: sheets, topics, the raw archive and metric stores."""
