import sys

from careledger.cli import main

sys.exit(main())
