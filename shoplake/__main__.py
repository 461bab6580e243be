"""``python -m shoplake``: see :mod:`shoplake.cli`."""

import sys

from shoplake.cli import main

sys.exit(main())
