"""Entry point for ``python -m yieldmart`` and ``spark-submit``."""

import sys

from yieldmart.cli import main

if __name__ == "__main__":
    sys.exit(main())
