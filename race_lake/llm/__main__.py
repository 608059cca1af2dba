"""Entry point for ``python -m race_lake.llm`` and ``spark-submit``."""

from race_lake.llm.cli import main

if __name__ == "__main__":
    main()
