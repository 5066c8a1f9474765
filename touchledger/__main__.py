"""CLI entry point for ``python -m touchledger`` and ``spark-submit``."""

from touchledger.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
