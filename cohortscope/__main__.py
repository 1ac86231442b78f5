import sys

from cohortscope.cli import main

sys.exit(main())
