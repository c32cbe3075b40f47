"""Entry point for ``python -m starhouse``."""

import sys

from starhouse.cli import main

sys.exit(main())
