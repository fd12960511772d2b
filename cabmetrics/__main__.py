import sys

from cabmetrics.cli import main

sys.exit(main())
