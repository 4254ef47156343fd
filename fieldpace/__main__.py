"""Entry point for `python -m fieldpace`."""

from fieldpace.cli import main

raise SystemExit(main())
