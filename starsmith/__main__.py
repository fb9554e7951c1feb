"""Entry point for `python -m starsmith` and for spark-submit."""

from starsmith.cli import main

if __name__ == "__main__":
    main()
