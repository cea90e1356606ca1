"""Entry point for ``python -m orderlens.llm`` and ``spark-submit``."""

from orderlens.llm.cli import main

if __name__ == "__main__":
    main()
