"""Run with ``python -m draftlens`` or pass this file to ``spark-submit``."""

from draftlens.cli import main

if __name__ == "__main__":
    main()
