"""CLI entry point for ``python -m footwatch`` and ``spark-submit``."""

from footwatch.cli import main

main()
