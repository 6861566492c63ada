"""Reference SQL of the queries.

Each ``<query>.sql`` file beside the query code states in plain SQL what
the query returns, over the relations as tables named ``regions``,
``locations``, ``shipments`` and ``order_lines``.  The SQL is written for
DuckDB and is used to check the Spark plans on small data.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ("freightlanes.queries",)


def reference_sql(name: str) -> str | None:
    for package in _PACKAGES:
        path = resources.files(package) / f"{name}.sql"
        if path.is_file():
            return path.read_text()
    return None


def all_reference_sql() -> dict[str, str]:
    found = {}
    for package in _PACKAGES:
        for path in resources.files(package).iterdir():
            if path.name.endswith(".sql"):
                found[path.name[: -len(".sql")]] = path.read_text()
    return dict(sorted(found.items()))
