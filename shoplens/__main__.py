"""``python -m shoplens run ...``: see ``shoplens.plans.cli``."""

import sys

from .plans.cli import main

sys.exit(main())
