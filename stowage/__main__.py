"""CLI entry point for ``python -m stowage`` and ``spark-submit stowage/__main__.py``."""

import sys

from stowage.cli import main

if __name__ == "__main__":
    sys.exit(main())
