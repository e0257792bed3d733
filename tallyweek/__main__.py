import sys

from tallyweek.cli import main

sys.exit(main())
