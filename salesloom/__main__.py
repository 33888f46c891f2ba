"""Run a query or job: ``python -m salesloom --help``."""

from salesloom.cli import main

main()
