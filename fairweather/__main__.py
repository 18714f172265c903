"""Entry point for ``python -m fairweather`` and for spark-submit."""

from fairweather.cli import main

if __name__ == "__main__":
    main()
