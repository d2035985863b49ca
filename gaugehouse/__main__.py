"""CLI entry point: run ``python -m gaugehouse``, or pass this file to ``spark-submit``."""

import sys

from gaugehouse.cli.main import main

if __name__ == "__main__":
    sys.exit(main())
