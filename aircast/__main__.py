"""Entry point for `python -m aircast` and spark-submit."""

import sys

from aircast.cli import main

if __name__ == "__main__":
    sys.exit(main())
