import sys

from barflow.cli import main

sys.exit(main())
