"""Reference implementations of the jobs, written as plain DuckDB SQL over the input tables.

The queries are in the `sql` folders next to the jobs. They are written for clarity rather than scale, and serve as
documentation and as an independent correctness check. A first line of `-- uses: a, b` declares the queries that a
query depends on, and `{{name}}` inlines the contents of another file.
"""

import re
from pathlib import Path

_SQL_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
}


def list_specifications() -> list[str]:
    """Return the names of all queries, covering both jobs and the steps shared between jobs."""
    return list(_SQL_FILES)


def build_specification_sql(name: str) -> str:
    """Build runnable SQL for the query `name`, with its dependencies included as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_render_sql(cte_name)})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _render_sql(name: str) -> str:
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: _render_sql(match[1]),
        _SQL_FILES[name].read_text(),
    )


def _resolve_dependencies(name: str) -> list[str]:
    header = re.match(r"-- uses: (.*)", _SQL_FILES[name].read_text())
    dependencies = header[1].split(", ") if header else []
    return list(
        dict.fromkeys(
            [
                *(
                    cte_name
                    for dependency in dependencies
                    for cte_name in _resolve_dependencies(dependency)
                ),
                name,
            ]
        )
    )
