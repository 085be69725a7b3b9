"""CLI entry point for ``python -m ritornel`` and ``spark-submit``."""

from ritornel.cli import main

if __name__ == "__main__":
    main()
