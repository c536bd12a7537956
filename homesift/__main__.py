"""CLI entry point for ``python -m homesift``."""

from homesift.cli import main

main()
