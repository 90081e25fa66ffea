"""Command-line entry point for the corpus reports: ``python -m strayfinder.llm <job> [options]``."""

from strayfinder.cli import discover_jobs, main
from strayfinder.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
