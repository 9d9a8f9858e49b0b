"""Entry point for `python -m airtally` and for spark-submit."""

import sys

from airtally.cli import main

if __name__ == "__main__":
    sys.exit(main())
