"""CLI entry point; this file can also be passed to ``spark-submit``."""

import sys

from spokewise.cli import main

if __name__ == "__main__":
    sys.exit(main())
