"""Entry point: run ``python -m trayline``, or pass this file to ``spark-submit``."""

import sys

from trayline.cli import main

if __name__ == "__main__":
    sys.exit(main())
