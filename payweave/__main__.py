"""Entry point for ``python -m payweave`` and ``spark-submit``."""

from payweave.cli import main

if __name__ == "__main__":
    main()
