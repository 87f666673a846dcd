"""Entry point for ``python -m panelforge``."""

from panelforge.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
