"""Entry point for ``python -m ratewake.llm <result> --data <folder> --out <folder>``."""

from ratewake.llm.cli import main

if __name__ == "__main__":
    main()
