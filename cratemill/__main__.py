"""Entry point for ``python -m cratemill`` and for ``spark-submit``."""

from cratemill.cli import main

if __name__ == "__main__":
    main()
