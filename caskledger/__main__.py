"""Entry point for ``python -m caskledger`` and ``spark-submit``."""

import sys

from caskledger.cli import main

if __name__ == "__main__":
    sys.exit(main())
