"""Single-node reference SQL (DuckDB dialect) defining the expected result of each query.

The SQL favours clarity over speed and shares no logic with the Spark code, so that tests can
compare the two. A file can reference another file's result by using that file's name as a table.
"""

from __future__ import annotations

import re
from importlib.resources import files


def names() -> list[str]:
    """Return the sorted names of the available SQL files, without their extension."""
    file_names = (entry.name for entry in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in file_names if name.endswith(".sql")
    )


def build_statement(name: str, secret: str) -> str:
    """Build a self-contained query over the input tables; ``secret`` is the pseudonymization key."""
    available_names, ctes = set(names()), {}

    def add_cte(cte_name: str) -> None:
        sql = files(__name__).joinpath(f"{cte_name}.sql").read_text(encoding="utf-8")
        for dependency in re.findall(r"(?:FROM|JOIN)\s+(\w+)", sql):
            if dependency in available_names and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = f"{cte_name} AS MATERIALIZED (\n{sql})"

    add_cte(name)
    statement = "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
    return statement.replace("$secret", "'" + secret.replace("'", "''") + "'")
