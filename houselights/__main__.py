"""Entry point for `python -m houselights` and for spark-submit."""

from houselights.cli import main

if __name__ == "__main__":
    main()
