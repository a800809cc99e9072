"""CLI entry point. Run with ``python -m funnelmart``, or pass this file to spark-submit."""

from funnelmart.cli import main

if __name__ == "__main__":
    main()
