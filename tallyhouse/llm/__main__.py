"""CLI entry point for the training-data jobs: ``python -m tallyhouse.llm JOB FOLDER``."""

from tallyhouse.cli import main
from tallyhouse.llm.queries import JOBS

main(jobs={job.__name__: job for job in JOBS})
