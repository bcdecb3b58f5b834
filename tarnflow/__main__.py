"""CLI entry point for ``python -m tarnflow`` and ``spark-submit``."""

import sys

from tarnflow.cli import main

if __name__ == "__main__":
    sys.exit(main())
