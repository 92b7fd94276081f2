"""CLI entry point: run ``python -m shoptrail``, or pass this file to ``spark-submit``."""

from shoptrail.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
