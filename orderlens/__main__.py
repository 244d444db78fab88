"""Entry point for ``python -m orderlens`` and spark-submit."""

from orderlens.cli import main

raise SystemExit(main())
