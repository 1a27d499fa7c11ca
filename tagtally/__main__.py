"""Entry point for ``python -m tagtally``."""

from tagtally.cli import main

if __name__ == "__main__":
    main()
