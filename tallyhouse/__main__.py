"""Entry point for running a job with ``python -m tallyhouse`` or ``spark-submit``."""

import sys

from tallyhouse.cli import main

if __name__ == "__main__":
    sys.exit(main())
