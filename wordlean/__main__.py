"""Entry point for ``python -m wordlean`` and ``spark-submit``."""

import sys

from wordlean.cli import main

sys.exit(main())
