"""CLI entry point for ``python -m gaugeloom`` and ``spark-submit``."""

from gaugeloom.cli.main import main

if __name__ == "__main__":
    main()
