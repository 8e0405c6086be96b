"""The entry point for `python -m platterhouse` and for spark-submit."""

import sys

from platterhouse.cli import main

if __name__ == "__main__":
    sys.exit(main())
