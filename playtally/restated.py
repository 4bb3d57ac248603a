"""DuckDB reference implementations of the named queries, for independently verifying results.

Each package has one `sql/<query>.sql` file per query. These may select from the shared views in
`sources/sql`, which reimplement the decoding of the raw tables.
"""

import re
from importlib import resources

_VIEWS_PACKAGE = "playtally.sources"


def load_restated_queries(*packages: str) -> dict[str, str]:
    """Load the packages' reference queries as self-contained SQL statements, keyed by name."""
    views = _read_sql_files(_VIEWS_PACKAGE)
    return {
        name: _prepend_view_ctes(sql, views)
        for package in packages
        for name, sql in _read_sql_files(package).items()
    }


def _read_sql_files(package: str) -> dict[str, str]:
    sql_files = sorted(
        resources.files(package).joinpath("sql").iterdir(), key=lambda file: file.name
    )
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8") for file in sql_files
    }


def _prepend_view_ctes(sql: str, views: dict[str, str]) -> str:
    referenced_views = [
        name for name in views if re.search(rf"\b(?:FROM|JOIN) {name}\b", sql)
    ]
    if not referenced_views:
        return sql
    ctes = ",\n".join(
        f"{name} AS (\n{_prepend_view_ctes(views[name], views)}\n)"
        for name in referenced_views
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql}\n)"
