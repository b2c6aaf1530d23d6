"""CLI entry point for ``python -m fragboard`` and ``spark-submit``."""

import sys

from fragboard.cli import main

if __name__ == "__main__":
    sys.exit(main())
