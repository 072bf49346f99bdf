"""CLI entry point for ``python -m roadlake`` and ``spark-submit``."""

from roadlake.cli import main

main()
