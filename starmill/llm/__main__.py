"""``python -m starmill.llm``: list the corpus jobs, or run one."""

from starmill.cli import main
from starmill.llm import queries

if __name__ == "__main__":
    main(offered={name: getattr(queries, name) for name in queries.__all__})
