"""CLI entry point script for ``spark-submit``, which cannot run a module."""

from tidemark.cli import main

if __name__ == "__main__":
    main()
