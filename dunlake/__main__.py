"""Entry point for ``python -m dunlake`` and for ``spark-submit``."""

import sys

from dunlake.cli import main

sys.exit(main())
