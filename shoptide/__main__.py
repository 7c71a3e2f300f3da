import sys

from shoptide.cli import main

sys.exit(main())
