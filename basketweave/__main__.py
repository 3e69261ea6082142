"""Entry point for ``python -m basketweave`` and spark-submit."""

from basketweave.cli import main

if __name__ == "__main__":
    main()
