"""Entry point for running jobs with `python -m tillscope` or `spark-submit`."""

from tillscope.cli import main

if __name__ == "__main__":
    main()
