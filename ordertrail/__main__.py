"""CLI entry point for `python -m ordertrail` and `spark-submit`."""

from ordertrail.cli import main

if __name__ == "__main__":
    main()
