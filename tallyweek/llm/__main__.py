import sys

from tallyweek.llm.cli import main

sys.exit(main())
