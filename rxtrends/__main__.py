import sys

from rxtrends.cli import main

sys.exit(main())
