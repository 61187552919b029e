"""CLI entry point for `python -m keelbook` and `spark-submit`."""

from keelbook.cli import main

if __name__ == "__main__":
    main()
