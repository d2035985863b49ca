"""Look up predefined queries and their equivalent SQL by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from pathlib import Path
from string import Template

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PLANS_DIR = Path(__file__).parent


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in the ``queries`` modules, keyed by name."""
    subpackages = [
        module.name
        for module in pkgutil.iter_modules([str(_PLANS_DIR)])
        if module.ispkg
    ]
    modules = [
        import_module(f"{__package__}.{subpackage}.queries")
        for subpackage in subpackages
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def load_equivalent_sql(query: Query) -> str | None:
    """Return the query's equivalent DuckDB SQL, or None if it has none.

    The SQL reads from views named after the tables, and omits columns that hold a processing time
    or depend on file layout. In the SQL files, ``$name`` is a placeholder for the shared subquery
    in this directory's ``name.sql``.
    """
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return _render_sql_template(path) if path.exists() else None


def _render_sql_template(path: Path) -> str:
    template = Template(path.read_text(encoding="utf-8"))
    placeholders = template.get_identifiers()
    return template.safe_substitute(
        {
            n: f"(\n{_render_sql_template(_PLANS_DIR / f'{n}.sql')})"
            for n in placeholders
        }
    )
