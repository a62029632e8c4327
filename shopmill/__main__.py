"""Entry point for `python -m shopmill` and `spark-submit`."""

import sys

from shopmill.cli import main

sys.exit(main())
