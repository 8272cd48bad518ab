"""CLI entry point for ``python -m tastemine`` and ``spark-submit``."""

from tastemine.cli import main

if __name__ == "__main__":
    main()
