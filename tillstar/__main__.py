import sys

from tillstar.cli import main

sys.exit(main())
