"""Entry point for ``python -m capstrata`` and ``spark-submit``."""

import sys

from capstrata.cli import main

if __name__ == "__main__":
    sys.exit(main())
