"""Entry point for `python -m ordermart` and for spark-submit."""

import sys

from ordermart.cli import main

sys.exit(main())
