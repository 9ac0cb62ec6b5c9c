"""Reference DuckDB queries that the tests compare each job's output against.

The queries favor readability over performance. A `-- uses: a, b` directive on the first line
includes a.sql and b.sql as CTEs named `a` and `b`.
"""

from __future__ import annotations

from pathlib import Path

_MODULE_DIR = Path(__file__).parent
_USES_DIRECTIVE = "-- uses:"


def load_sql(name: str, sql_dir: Path = _MODULE_DIR) -> str:
    """Load `<name>.sql` from `sql_dir`, or else this package, inlining its dependencies as CTEs."""
    path = sql_dir / f"{name}.sql"
    query = (path if path.exists() else _MODULE_DIR / path.name).read_text(
        encoding="utf-8"
    )
    if not query.startswith(_USES_DIRECTIVE):
        return query
    header, body = query.split("\n", 1)
    dependencies = (
        dependency.strip()
        for dependency in header.removeprefix(_USES_DIRECTIVE).split(",")
    )
    ctes = ",\n".join(
        f"{dependency} AS (\n{load_sql(dependency, sql_dir)})"
        for dependency in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{body})\n"


def has_sql(name: str) -> bool:
    """Return whether the job has a reference query."""
    return (_MODULE_DIR / f"{name}.sql").exists()
