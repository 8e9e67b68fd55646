"""CLI entry point for `python -m stintworks` and `spark-submit`."""

import sys

from stintworks.cli import main

if __name__ == "__main__":
    sys.exit(main())
