"""Entry point for ``python -m spotheat`` and ``spark-submit``."""

import sys

from spotheat.cli import main

sys.exit(main())
