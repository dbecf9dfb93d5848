"""DataFrame-in, DataFrame-out operators for the marketplace reports.

Beside the modules (here and in :mod:`orderlens.plans`) lie ``<report>.sql``
files: independent DuckDB statements stating what a report returns over the
raw tables.  The test suite runs both and compares them.
"""

from __future__ import annotations

from importlib import resources

_SQL_PACKAGES = ("orderlens.operators", "orderlens.plans")


def _sql_files():
    for package in _SQL_PACKAGES:
        for path in resources.files(package).iterdir():
            if path.name.endswith(".sql"):
                yield path.name[: -len(".sql")], path


def reference_sql(name: str) -> str:
    """The DuckDB statement stating what report ``name`` returns."""
    for found, path in _sql_files():
        if found == name:
            return path.read_text(encoding="utf-8")
    raise KeyError(name)


def reference_sql_names() -> list[str]:
    """Names of all reports that have a reference statement."""
    return sorted(name for name, _ in _sql_files())
