"""Reference implementations of the jobs in plain DuckDB SQL, used as expected results in tests.

The queries favour clarity over performance: inequality joins and ranking where the jobs use
sweep lines and timelines. They assume default parameters and source tables registered as views.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_expected_sql(sql_dir: Path = _SQL_DIR) -> dict[str, str]:
    """Return the full query for each ``<job>.sql`` file in a directory, keyed by job name.

    A ``-- uses: a, b`` line includes other files, from this package or ``shared``, as CTEs.
    """
    return {
        path.stem: _prepend_ctes(_read_sql_file(path))
        for path in sorted(sql_dir.glob("*.sql"))
    }


def load_partial_sql() -> dict[str, str]:
    """Return queries for the model-independent columns of model results, keyed by query name."""
    return load_expected_sql(_SQL_DIR / "partial")


def _prepend_ctes(query: str) -> str:
    ctes = [f"{name} AS (\n{sql})" for name, sql in _resolve_subqueries(query).items()]
    return (
        "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{query})" if ctes else query
    )


def _resolve_subqueries(query: str) -> dict[str, str]:
    subqueries = {}
    for names in _USES_PATTERN.findall(query):
        for name in names.split(", "):
            sql = _read_sql_file(next(_SQL_DIR.rglob(f"{name}.sql")))
            subqueries |= _resolve_subqueries(sql) | {name: sql}
    return subqueries


def _read_sql_file(path: Path) -> str:
    return path.read_text(encoding="utf-8")
