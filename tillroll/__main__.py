"""Run with `python -m tillroll`, or pass this file to `spark-submit`."""

import sys

from tillroll.cli import main

sys.exit(main())
