"""CLI entry point. This file can also be passed to spark-submit."""

import sys

from tillframe.cli import main

if __name__ == "__main__":
    sys.exit(main())
