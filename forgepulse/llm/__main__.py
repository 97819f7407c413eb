"""Entry point of `python -m forgepulse.llm`."""

from forgepulse.llm.cli import main

if __name__ == "__main__":
    main()
