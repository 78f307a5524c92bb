"""DuckDB reference queries for verifying job results on small datasets.

Each ``.sql`` file next to a job computes its result as simply as possible, with no regard for scale.
A query can reference other SQL files by name.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def names() -> list[str]:
    """Return the sorted names of all reference queries."""
    return sorted(_SQL_FILES)


def build_statement(name: str, **overrides: str) -> str:
    """Build a self-contained query over the data folder's tables, with its dependencies as CTEs.

    ``overrides`` maps query names to SQL to use instead of their files.
    """
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = overrides.get(cte_name) or _SQL_FILES[cte_name].read_text(
            encoding="utf-8"
        )
        for source in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if source in _SQL_FILES and source not in ctes:
                add_cte(source)
        ctes[cte_name] = sql

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
