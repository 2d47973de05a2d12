"""Reference SQL definitions of the job results, written for DuckDB.

Each job with an exactly specified result has a `<job name>.sql` file next to its module. The queries favour
readability over scalability, and the tests check each job's output against its query.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

CLEANED_RECORDS_SQL_PATH = Path(__file__).parent / "sources" / "cleaned_records.sql"


def get_sql_definition(job: Callable) -> str | None:
    """Return a standalone query over the raw tables that matches `job` with default options, or None if it has none."""
    sql_path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    if not sql_path.exists():
        return None
    return f"{CLEANED_RECORDS_SQL_PATH.read_text()}SELECT * FROM (\n{sql_path.read_text()})"
