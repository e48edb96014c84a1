"""Entry point for `python -m mostrador` and for spark-submit."""

import sys

from mostrador.cli import main

sys.exit(main())
