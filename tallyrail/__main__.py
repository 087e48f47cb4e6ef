"""Entry point for ``python -m tallyrail`` and ``spark-submit``."""

from tallyrail.cli import main

if __name__ == "__main__":
    main()
