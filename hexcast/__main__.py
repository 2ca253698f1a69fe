"""CLI entry point for `python -m hexcast` and `spark-submit`."""

from hexcast.cli import main

if __name__ == "__main__":
    main()
