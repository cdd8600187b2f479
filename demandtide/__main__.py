"""Entry point for ``python -m demandtide``."""

from demandtide.cli import main

if __name__ == "__main__":
    main()
