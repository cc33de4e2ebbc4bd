"""Entry point for ``python -m panelforge`` and ``spark-submit``."""

from panelforge.cli import main

if __name__ == "__main__":
    main()
