"""Entry point for `python -m kerbstone`."""

from kerbstone.cli import main

raise SystemExit(main())
