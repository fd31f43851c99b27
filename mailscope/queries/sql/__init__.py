"""What the queries compute, stated a second time as plain DuckDB SQL. The tests compare the two.

Each file holds one SELECT over the tables of a data folder. A line ``-- uses: a, b`` makes the SELECTs
of other files available to it under their names.
"""

from __future__ import annotations

import re
from importlib import resources


def duckdb_sql(name: str) -> str:
    """The file ``<name>.sql`` as a statement that runs on its own."""
    return with_dependency_ctes(_read_sql(name))


def with_dependency_ctes(select: str) -> str:
    """Put the files that ``select`` uses, directly or not, in front of it as common table expressions."""
    used = ",\n".join(
        f"{name} AS (\n{_read_sql(name)})"
        for name in dict.fromkeys(_find_dependencies(select))
    )
    return f"WITH {used}\nSELECT * FROM (\n{select})" if used else select


def _find_dependencies(select: str) -> list[str]:
    direct = [
        name
        for line in re.findall("^-- uses: (.*)", select, re.MULTILINE)
        for name in line.split(", ")
    ]
    return [
        name for used in direct for name in (*_find_dependencies(_read_sql(used)), used)
    ]


def _read_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
