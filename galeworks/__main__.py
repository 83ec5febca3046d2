"""Entry point for ``python -m galeworks`` and ``spark-submit``."""

from galeworks.cli import main

if __name__ == "__main__":
    main()
