"""CLI entry point for ``python -m lakeprep`` and ``spark-submit``."""

from lakeprep.cli import main

if __name__ == "__main__":
    main()
