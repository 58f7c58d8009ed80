"""CLI entry point for ``python -m feedwarden`` and ``spark-submit``."""

import sys

from feedwarden.cli import main

sys.exit(main())
