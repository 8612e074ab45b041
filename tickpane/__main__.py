"""CLI entry point for ``python -m tickpane`` and ``spark-submit``."""

from tickpane.cli import main

if __name__ == "__main__":
    main()
