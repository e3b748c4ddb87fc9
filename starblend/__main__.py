"""Entry point for ``python -m starblend`` and ``spark-submit starblend/__main__.py``."""

from starblend.cli import main

if __name__ == "__main__":
    main()
