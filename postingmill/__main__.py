"""CLI entry point for ``python -m postingmill`` and ``spark-submit``."""

from postingmill.cli import main

if __name__ == "__main__":
    main()
