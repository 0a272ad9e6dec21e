"""CLI entry point for `python -m chipledger` and `spark-submit`."""

from chipledger.cli import main

if __name__ == "__main__":
    main()
