"""Run a corpus job: `python -m shopmill.llm --help`."""

import sys

from shopmill.cli import main
from shopmill.llm import commands

sys.exit(main(jobs=commands))
