"""CLI entry point for ``python -m gameshelf`` and ``spark-submit``."""

from gameshelf.cli import main

if __name__ == "__main__":
    main()
