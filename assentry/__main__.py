"""Run a job with ``python -m assentry app=NAME key=value ...`` or through ``spark-submit``."""

import sys

from assentry.cli import main

if __name__ == "__main__":
    sys.exit(main())
