"""Entry point for ``python -m loadline`` and for ``spark-submit``."""

from loadline.cli import main

if __name__ == "__main__":
    main()
