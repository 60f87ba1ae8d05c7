"""CLI entry point: run ``python -m aftercast``, or pass this file to ``spark-submit``."""

from aftercast.cli import main

if __name__ == "__main__":
    main()
