"""Run the CLI with ``python -m erario`` or ``spark-submit erario/__main__.py``."""

import sys

from erario.cli import main

sys.exit(main())
