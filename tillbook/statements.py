"""Reference SQL (DuckDB dialect) that defines each query's expected result independently of its Spark plan.

Each package keeps the statements for its queries in its ``sql`` folder. They can reference the input
tables and the shared CTEs below, which are defined in ``sources/sql``.
"""

from collections.abc import Callable
from importlib.resources import files
from importlib.resources.abc import Traversable

SHARED_CTES = (
    "parsed_sales",
    "dated_sales",
    "dated_resends",
    "snapshots",
    "csv_fields",
    "csv_rows",
)


def _get_sql_file(query: Callable) -> Traversable:
    package = query.__module__.rpartition(".")[0]
    return files(package) / "sql" / f"{query.__name__}.sql"


def has_statement(query: Callable) -> bool:
    """Return whether the query has reference SQL. Estimates and most fitted models cannot be expressed in SQL."""
    return _get_sql_file(query).is_file()


def load_statement(query: Callable) -> str:
    """Load the query's reference SQL, including the shared CTEs it depends on."""
    return with_shared_ctes(_get_sql_file(query).read_text(encoding="utf-8"))


def with_shared_ctes(body: str) -> str:
    """Prepend the definitions of the shared CTEs that a statement depends on."""
    definitions: list[str] = []
    for name in reversed(SHARED_CTES):
        if any(name in text for text in (body, *definitions)):
            definition = (files("tillbook.sources") / "sql" / f"{name}.sql").read_text(
                encoding="utf-8"
            )
            definitions.insert(0, f"{name} AS (\n{definition})")
    return (
        f"WITH {', '.join(definitions)}\nSELECT * FROM (\n{body})"
        if definitions
        else body
    )
