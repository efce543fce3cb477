"""Entry point for ``python -m sightline`` and for spark-submit."""

from sightline.cli import main

if __name__ == "__main__":
    main()
