"""Schema definitions and validation for the input tables. Timestamps are in local wall-clock time."""

from pyspark.sql.types import StructType

TABLE_SCHEMAS = {
    "patrons": """user_id bigint, card_no string, full_name string, gender string, college string, identity string,
        birth_year int, enrol_year int""",
    "entry_records": """record_id bigint, user_id bigint, ts timestamp_ntz, gate string, direction string,
        logged_at timestamp_ntz""",
    "seat_records": """record_id bigint, user_id bigint, room string, seat_id bigint, sit_at timestamp_ntz,
        leave_at timestamp_ntz, logged_at timestamp_ntz""",
    "rooms": "room string, building string, opens_hour int, closes_hour int",
    "seat_inventory": "seat_id bigint, room string, usable boolean",
    "academic_calendar": "period_id bigint, semester string, phase string, first_day date, last_day date",
    "books": """book_id bigint, title string, doc_type string, language string, subject string, content string,
        copies int, course_codes array<string>""",
    "loans": """loan_id bigint, user_id bigint, book_id bigint, borrowed_at timestamp_ntz, due_at timestamp_ntz,
        returned_at timestamp_ntz, renewals int, updated_at timestamp_ntz""",
    "loan_changes": """change_id bigint, loan_id bigint, op string, changed_at timestamp_ntz, user_id bigint,
        book_id bigint, borrowed_at timestamp_ntz, due_at timestamp_ntz, returned_at timestamp_ntz, renewals int""",
    "articles": """article_id bigint, column_name string, language string, title string, content string,
        published_at timestamp_ntz""",
    "access_log": """record_id bigint, user_id bigint, ts timestamp_ntz, article_id bigint, action string,
        logged_at timestamp_ntz""",
    "server_lines": "line_id bigint, line string",
    "scholars": "scholar_id bigint, full_name string, dept string, inst string",
    "authorships": "paper_id string, scholar_id bigint, author_pos int, field string, pub_year int",
}


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from a stored table or has the wrong type."""


def declared_schema(table: str) -> StructType:
    """Return the expected schema for `table`."""
    return StructType.fromDDL(TABLE_SCHEMAS[table])


def check_schema(actual: StructType, expected: StructType, path: str) -> None:
    """Raise `SchemaMismatch` if an expected column is missing or has the wrong type. Extra columns are allowed."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    errors = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in expected
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise SchemaMismatch(f"{path}: {'; '.join(errors)}")
