"""Entry point for ``python -m waylake`` and for spark-submit."""

from waylake.cli import main

if __name__ == "__main__":
    main()
