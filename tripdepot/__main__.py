import sys

from tripdepot.cli import main

sys.exit(main())
