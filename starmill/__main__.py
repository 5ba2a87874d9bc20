"""Entry point for ``python -m starmill`` and for ``spark-submit``."""

from starmill.cli import main

if __name__ == "__main__":
    main()
