"""CLI entry point for the corpus jobs: ``python -m holdfast.llm <job> <data_dir> [options]``."""

import sys

from holdfast.cli import main
from holdfast.llm import jobs

if __name__ == "__main__":
    sys.exit(main(modules=[jobs]))
