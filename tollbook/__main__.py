"""Entry point for `python -m tollbook` and spark-submit."""

from tollbook.cli import main

if __name__ == "__main__":
    main()
