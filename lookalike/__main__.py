"""CLI entry point for ``python -m lookalike`` and ``spark-submit``."""

from lookalike.cli import main

if __name__ == "__main__":
    main()
