"""Run a job: ``python -m tiercast --help``, or pass this file to ``spark-submit``."""

from tiercast.cli import main

if __name__ == "__main__":
    main()
