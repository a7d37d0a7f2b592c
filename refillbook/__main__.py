"""CLI entry point for ``python -m refillbook``."""

from refillbook.cli import main

if __name__ == "__main__":
    main()
