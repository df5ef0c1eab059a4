"""CLI entry point for ``python -m nightlag`` and ``spark-submit``."""

import sys

from nightlag.cli import main

if __name__ == "__main__":
    sys.exit(main())
