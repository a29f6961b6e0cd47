import sys

from belated.cli import main

sys.exit(main())
