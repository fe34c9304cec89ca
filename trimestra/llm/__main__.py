"""Entry point for ``python -m trimestra.llm``, which exposes each corpus query as a subcommand."""

from trimestra.cli import main
from trimestra.llm import queries

if __name__ == "__main__":
    main(plans=[queries])
