"""Entry point for ``python -m stillroom`` and ``spark-submit``."""

import sys

from stillroom.cli import main

sys.exit(main())
