"""CLI entry point for ``python -m churnwell`` and ``spark-submit``."""

import sys

from churnwell.cli import main

if __name__ == "__main__":
    sys.exit(main())
