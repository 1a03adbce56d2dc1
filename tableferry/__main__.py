"""Entry point for ``python -m tableferry`` and ``spark-submit``."""

import sys

from tableferry.cli import main

sys.exit(main())
