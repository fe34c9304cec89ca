"""Entry point for ``python -m trimestra`` and ``spark-submit``."""

from trimestra.cli import main

if __name__ == "__main__":
    main()
