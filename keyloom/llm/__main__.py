"""CLI entry point for the corpus jobs: ``python -m keyloom.llm list`` and ``python -m keyloom.llm run``."""

import sys

from keyloom.cli import main
from keyloom.jobs import get_module_jobs
from keyloom.llm import jobs

sys.exit(main(jobs=get_module_jobs(jobs)))
