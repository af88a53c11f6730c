"""Run a job from the command line: ``python -m crewledger <job> --input <location>``."""

import sys

from crewledger.cli import main

if __name__ == "__main__":
    sys.exit(main())
