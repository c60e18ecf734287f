"""Entry point for ``python -m firmatlas`` and for ``spark-submit``."""

from firmatlas.cli import main

if __name__ == "__main__":
    main()
