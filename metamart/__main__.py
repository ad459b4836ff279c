"""CLI entry point for ``python -m metamart`` and ``spark-submit metamart/__main__.py``."""

import sys

from metamart.cli import main

sys.exit(main())
