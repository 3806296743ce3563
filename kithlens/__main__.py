"""Entry point for ``python -m kithlens`` and ``spark-submit``."""

from kithlens.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
