"""CLI entry point for ``python -m ritornel.llm``."""

from ritornel.llm.cli import main

if __name__ == "__main__":
    main()
