"""Command-line interface: ``python -m quakesift.llm JOB --input FOLDER [--result NEW_FOLDER] [options]``."""

from quakesift.cli import main
from quakesift.llm.jobs import JOBS

main(jobs=JOBS, description="Run a job that prepares a text corpus.")
