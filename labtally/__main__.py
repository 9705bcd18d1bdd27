"""Entry point for ``python -m labtally`` and ``spark-submit``."""

from labtally.cli import main

if __name__ == "__main__":
    main()
