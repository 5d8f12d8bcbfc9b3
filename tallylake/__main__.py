"""CLI entry point for `python -m tallylake` and `spark-submit tallylake/__main__.py`."""

import sys

from tallylake.cli import main

sys.exit(main())
