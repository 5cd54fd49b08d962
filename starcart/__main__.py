"""Entry point for `python -m starcart`."""

from starcart.cli import main

main()
