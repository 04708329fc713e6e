"""Entry point for `python -m pricepact` and `spark-submit`."""

import sys

from pricepact.cli import main

if __name__ == "__main__":
    sys.exit(main())
