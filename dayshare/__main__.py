"""CLI entry point, run as ``python -m dayshare`` or as the script passed to ``spark-submit``."""

from dayshare.cli import main

if __name__ == "__main__":
    main()
