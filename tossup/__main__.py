"""Entry point for ``python -m tossup`` and ``spark-submit``."""

from tossup.cli import main

if __name__ == "__main__":
    main()
