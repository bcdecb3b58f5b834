"""CLI subcommands. Each is a thin wrapper that maps its arguments to a library call."""
