"""Entry point for ``python -m zonecast`` and ``spark-submit``."""

from zonecast.cli import main

if __name__ == "__main__":
    main()
