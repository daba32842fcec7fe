import sys

from tripledger.cli import main

sys.exit(main())
