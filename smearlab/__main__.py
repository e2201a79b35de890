"""Run with ``python -m smearlab``, or pass this file to ``spark-submit``."""

from smearlab.cli import main

main()
