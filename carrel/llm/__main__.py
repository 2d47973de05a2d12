"""Command-line entry point for the corpus jobs: `python -m carrel.llm <job> --data DIR --out DIR [options]`."""

from carrel.cli import main
from carrel.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS)
