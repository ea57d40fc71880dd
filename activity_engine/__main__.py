"""``python -m activity_engine``: run a batch job from the command line."""

import sys

from activity_engine.cli import main

sys.exit(main())
