"""CLI entry point for ``python -m riskloom`` or ``spark-submit riskloom/__main__.py``."""

from riskloom.cli import main

raise SystemExit(main())
