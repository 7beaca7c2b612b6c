"""CLI entry point for `python -m riskvane`."""

import sys

from riskvane.cli import main

sys.exit(main())
