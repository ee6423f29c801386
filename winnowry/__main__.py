"""CLI entry point for ``python -m winnowry`` and ``spark-submit``."""

from winnowry.cli import main

if __name__ == "__main__":
    main()
