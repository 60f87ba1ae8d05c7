"""CLI entry point for the text corpus jobs: ``python -m aftercast.llm JOB --data FOLDER``."""

from aftercast.cli import main
from aftercast.llm.queries import QUERIES

if __name__ == "__main__":
    main(queries=QUERIES)
