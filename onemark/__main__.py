"""CLI entry point. Run ``python -m onemark`` or pass this file to spark-submit."""

import sys

from onemark.cli import main

sys.exit(main())
