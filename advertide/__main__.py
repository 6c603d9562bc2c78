"""Entry point for ``python -m advertide`` and spark-submit."""

from advertide.cli import main

if __name__ == "__main__":
    main()
