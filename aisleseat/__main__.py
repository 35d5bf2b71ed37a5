"""Entry point for ``python -m aisleseat`` and ``spark-submit``."""

from aisleseat.cli import main

if __name__ == "__main__":
    main()
