"""The command line over the corpus jobs: ``python -m homesift.llm list``."""

from homesift.cli import main

if __name__ == "__main__":
    main(packages=["homesift.llm"])
