"""Entry point for ``python -m keyloom`` and ``spark-submit``."""

from keyloom.cli import main

raise SystemExit(main())
