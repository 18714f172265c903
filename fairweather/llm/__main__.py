"""Entry point for ``python -m fairweather.llm``."""

from fairweather.llm.cli import main

if __name__ == "__main__":
    main()
