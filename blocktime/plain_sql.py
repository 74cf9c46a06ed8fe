"""Load reference DuckDB SQL, used to cross-check queries in tests and to define their results for analysts."""

import inspect
from collections.abc import Callable
from pathlib import Path

# Views shared by several statements, in dependency order.
_SHARED_VIEWS = ("csv_fields", "csv_flights", "timed_flights", "served_entries")


def load_plain_sql(query: Callable) -> str | None:
    """Load the `.sql` file named after `query`, adding the views it uses as CTEs. Return `None` if it is missing."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    if not path.exists():
        return None
    statement = path.read_text(encoding="utf-8")
    for view in reversed(_SHARED_VIEWS):
        if view in statement:
            definition = (Path(__file__).parent / "sources" / f"{view}.sql").read_text(
                encoding="utf-8"
            )
            statement = (
                f"WITH {view} AS (\n{definition})\nSELECT * FROM (\n{statement})\n"
            )
    return statement
