"""Entry point for ``python -m pricemill`` and ``spark-submit``."""

import sys

from pricemill.cli import main

if __name__ == "__main__":
    sys.exit(main())
