"""Run as ``python -m trayline.llm``, or pass this file to ``spark-submit``."""

import sys

from trayline.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())
