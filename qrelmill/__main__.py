"""CLI entry point for `python -m qrelmill` and `spark-submit`."""

from qrelmill.cli import main

if __name__ == "__main__":
    main()
