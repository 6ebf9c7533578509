"""Reference queries in DuckDB SQL for independently validating the plans' results.

The queries read the tables of a data directory as views of the same names. They may also reference
the views in `views/`, which `build_plan_sql` prepends as CTEs.
"""

import re
from importlib.resources import files

_SQL_FOLDER = files(__name__)


def list_sql_plans() -> list[str]:
    """Return the sorted names of the plans that have a reference query."""
    return sorted(_load_statements(_SQL_FOLDER))


def build_plan_sql(name: str) -> str:
    """Build a self-contained SQL statement that returns the plan's result."""
    statement = (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    views = _load_statements(_SQL_FOLDER / "views")
    ctes = [
        f"{view} AS (\n{views[view]})"
        for view in _resolve_view_dependencies(statement, views)
    ]
    if not ctes:
        return statement
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{statement})"


def _load_statements(folder) -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in folder.iterdir()
        if file.name.endswith(".sql")
    }


def _resolve_view_dependencies(statement: str, views: dict[str, str]) -> list[str]:
    """Return a statement's direct and transitive view dependencies in topological order."""
    dependencies = []
    for name in re.findall(r"(?:FROM|JOIN) (\w+)", statement):
        if name in views:
            dependencies += [*_resolve_view_dependencies(views[name], views), name]
    return list(dict.fromkeys(dependencies))
