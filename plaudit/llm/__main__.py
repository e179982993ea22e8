from plaudit.cli import main
from plaudit.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
