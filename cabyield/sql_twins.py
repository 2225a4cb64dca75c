"""DuckDB SQL equivalents of the Spark queries, written against an extract's tables.

Each is stored in the ``sql`` directory of its query's package. They favor readability over
scalability, so they serve as both documentation and an independent test of the Spark code.
"""

from __future__ import annotations

from importlib.resources import files

_SHARED_VIEWS = "shared_views"


def load_sql_equivalent(package: str, name: str) -> str:
    """Load the SQL equivalent of a query in ``cabyield.<package>``, including the shared views."""
    return with_shared_views(_read_sql(package, name))


def list_sql_equivalents(package: str) -> set[str]:
    """Return the names of the queries in ``cabyield.<package>`` that have a SQL equivalent."""
    sql_files = (files(f"cabyield.{package}") / "sql").iterdir()
    return {sql_file.name.removesuffix(".sql") for sql_file in sql_files} - {
        _SHARED_VIEWS
    }


def with_shared_views(statement: str) -> str:
    """Prepend the shared view definitions (``raw``, ``valid``, etc.) to a SQL statement."""
    return f"{_read_sql('operators', _SHARED_VIEWS)}\nSELECT * FROM (\n{statement}\n)"


def _read_sql(package: str, name: str) -> str:
    return (files(f"cabyield.{package}") / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
