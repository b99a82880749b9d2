"""CLI entry point for the training-data jobs: `python -m starsift.llm`."""

from starsift import cli
from starsift.llm import jobs

if __name__ == "__main__":
    raise SystemExit(cli.main(jobs=cli.discover_jobs(jobs)))
