"""Entry point for `python -m presswatch` and for `spark-submit`."""

from presswatch.cli import main

if __name__ == "__main__":
    main()
