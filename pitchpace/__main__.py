"""CLI entry point for ``python -m pitchpace`` and ``spark-submit``."""

from pitchpace.cli import main

if __name__ == "__main__":
    main()
