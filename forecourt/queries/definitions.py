"""Load the SQL that defines a query's result.

A file can depend on others in two ways. A ``-- needs: a, b`` header on the first line exposes their
results as CTEs with those names. A ``${a}`` placeholder expands to the full statement of ``a``, which
lets a file run it against its own tables that shadow the raw ones.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def has_definition(name: str) -> bool:
    return name in _SQL_FILES


def build_definition(name: str) -> str:
    """Build a single self-contained SQL statement over the raw tables."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_render_sql(cte_name)})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _render_sql(name: str) -> str:
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: build_definition(match[1]),
        _SQL_FILES[name].read_text(encoding="utf-8"),
    )


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of ``name`` in topological order, followed by ``name`` itself."""
    header = re.match(r"-- needs: (.*)", _SQL_FILES[name].read_text(encoding="utf-8"))
    dependencies = header[1].split(", ") if header else []
    return list(
        dict.fromkeys(
            [
                *(
                    cte_name
                    for dep in dependencies
                    for cte_name in _resolve_dependencies(dep)
                ),
                name,
            ]
        )
    )
