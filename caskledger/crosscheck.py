"""Reference SQL for cross-checking query results on DuckDB.

Each ``<name>.sql`` file is stored next to the corresponding Spark code and contains one SELECT
over the source tables. A ``-- uses: a, b as c`` line declares dependencies on other SQL files,
which can then be referenced as tables.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def build_statement(name: str, *extra_dirs: Path) -> str:
    """Build the executable SQL statement for ``name``, with its dependencies inlined as CTEs."""
    search_dirs = [Path(__file__).parent, *extra_dirs]
    sql_files = {
        path.stem: path
        for directory in search_dirs
        for path in directory.rglob("*.sql")
    }
    cte_bodies: dict[str, str] = {}

    def add_cte(reference: str) -> None:
        stem, _, alias = reference.partition(" as ")
        if (alias or stem) not in cte_bodies:
            body = sql_files[stem].read_text(encoding="utf-8")
            for line in _USES_PATTERN.findall(body):
                for dependency in line.split(", "):
                    add_cte(dependency)
            cte_bodies[alias or stem] = body

    add_cte(name)
    ctes = ",\n".join(f"{table} AS (\n{body})" for table, body in cte_bodies.items())
    return f"WITH {ctes}\nSELECT * FROM {name}"
