"""Entry point for `python -m tablevec` and for `spark-submit`."""

from tablevec.cli import main

if __name__ == "__main__":
    main()
