"""Entry point for ``python -m payrisk`` and ``spark-submit``."""

from payrisk.cli import main

if __name__ == "__main__":
    main()
