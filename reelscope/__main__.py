"""CLI entry point for `python -m reelscope` and `spark-submit`."""

from reelscope.cli import main

if __name__ == "__main__":
    main()
