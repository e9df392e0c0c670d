"""CLI entry point for ``python -m ripplecast`` and ``spark-submit``."""

from ripplecast.cli import main

main()
