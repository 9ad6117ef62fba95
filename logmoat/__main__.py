"""CLI entry point: ``python -m logmoat`` or ``spark-submit logmoat/__main__.py``."""

import sys

from logmoat.cli import main

sys.exit(main())
