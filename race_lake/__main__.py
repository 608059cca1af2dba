"""CLI entry point for ``python -m race_lake`` and spark-submit."""

from race_lake.cli import main

if __name__ == "__main__":
    main()
