"""Entry point for ``python -m runsift`` and ``spark-submit runsift/__main__.py``."""

from runsift.cli import main

main()
