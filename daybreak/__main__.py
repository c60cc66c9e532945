"""Entry point for ``python -m daybreak`` and for ``spark-submit``."""

import sys

from daybreak.cli import main

if __name__ == "__main__":
    sys.exit(main())
