"""CLI entry point for ``python -m creditroll`` and ``spark-submit creditroll/__main__.py``."""

from creditroll.cli import main

if __name__ == "__main__":
    main()
