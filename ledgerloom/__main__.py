"""Entry point for `python -m ledgerloom` and for `spark-submit`."""

from ledgerloom.cli import main

if __name__ == "__main__":
    main()
