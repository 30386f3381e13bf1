import sys

from shelfsift.cli import main

if __name__ == "__main__":
    sys.exit(main())
