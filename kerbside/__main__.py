import sys

from kerbside.cli import main

sys.exit(main())
