"""Entry point for ``python -m meterworks`` and ``spark-submit``."""

from meterworks.cli import main

main()
