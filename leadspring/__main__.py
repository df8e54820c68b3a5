import sys

from leadspring.cli import main

sys.exit(main())
