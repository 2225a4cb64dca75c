"""Entry point for ``python -m cabyield`` and ``spark-submit``."""

import sys

from cabyield.cli import main

if __name__ == "__main__":
    sys.exit(main())
