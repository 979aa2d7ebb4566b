"""CLI entry point. Run ``python -m tripflow.llm`` or pass this file to ``spark-submit``."""

import sys

from tripflow.cli import main
from tripflow.llm.commands import COMMANDS

if __name__ == "__main__":
    sys.exit(main(commands=COMMANDS))
