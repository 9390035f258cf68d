import sys

from dockledger.cli import main

sys.exit(main())
