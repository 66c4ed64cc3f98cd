"""Run a job with ``python -m txnscore`` or ``spark-submit``."""

import sys

from txnscore.cli import main

sys.exit(main())
