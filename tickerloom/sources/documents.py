"""Schema-based parsing of downloaded JSON documents, entirely in the JVM.

Each feed's `screen_*` function adds a `status` and the parsed contents to its files. Files are accepted or rejected as
a whole, since one invalid entry makes the download unreliable. Only rejected files keep their `body`, for quarantine.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.operators.rows import with_column_no_pushdown

# Maps the top-level fields of a provider's API error responses to file statuses.
API_ERROR_STATUSES = {
    "Information": "quota",
    "Note": "rate_limit",
    "Error Message": "invalid_request",
}
API_ERROR_SCHEMA = ", ".join(f"`{field}` string" for field in API_ERROR_STATUSES)
API_ERROR_STATUS_SQL = "CASE {} END".format(
    " ".join(
        f"WHEN document.`{field}` IS NOT NULL THEN '{status}'"
        for field, status in API_ERROR_STATUSES.items()
    )
)

ACCEPTED = "status IN ('ok', 'empty')"
REJECTED = f"NOT {ACCEPTED}"

_END_SENTINEL = f"end_{uuid.uuid4().hex}"


def parse_body(schema: str, extract_sql: str) -> str:
    """Build SQL that parses `body` and evaluates `extract_sql` against the resulting `document`.

    The result is null unless `body` is a single, complete, standard JSON object whose nesting matches `schema`.
    `from_json` ignores anything after the first value, so the body is wrapped in an array with a random sentinel as
    its second element. Trailing content then either invalidates the array or displaces the sentinel.
    """
    return f"""
        get(transform(
            filter(
                array(from_json(
                    concat('{{"items":[', body, ',{{"{_END_SENTINEL}":true}}]}}'),
                    'items array<struct<{schema}, {_END_SENTINEL} boolean>>, error string',
                    map('columnNameOfCorruptRecord', 'error',
                        'allowSingleQuotes', 'false',
                        'allowNonNumericNumbers', 'false'))),
                parsed -> parsed.error IS NULL AND get(parsed.items, 0) IS NOT NULL AND get(parsed.items, 1).{_END_SENTINEL}
            ),
            parsed -> transform(slice(parsed.items, 1, 1), document -> {extract_sql})[0]), 0)"""


def entries_status(empty_status: str = "empty") -> str:
    """Build SQL that derives a readable file's status from its parsed `entries`."""
    return f"""
        CASE WHEN entries IS NULL OR exists(entries, entry -> entry IS NULL) THEN 'malformed'
             WHEN size(entries) = 0 THEN '{empty_status}'
             ELSE 'ok'
        END"""


def validate_entries(
    files: DataFrame, schema: str, entries_sql: str, empty_status: str = "empty"
) -> DataFrame:
    """Parse and validate files that contain a list of entries.

    `entries_sql` must produce a typed array with null for each invalid entry.
    The resulting `status` is "unreadable", "malformed", `empty_status` or "ok".
    """
    parsed_files = with_column_no_pushdown(
        files, "entries", parse_body(schema, f"coalesce({entries_sql}, array())")
    )
    is_unreadable = (
        f"entries IS NULL AND {parse_body(API_ERROR_SCHEMA, 'true')} IS NULL"
    )
    return with_status(
        parsed_files,
        f"IF({is_unreadable}, 'unreadable', {entries_status(empty_status)})",
    )


def with_status(files: DataFrame, status_sql: str) -> DataFrame:
    """Add the `status` column and set `body` to null for accepted files."""
    return with_column_no_pushdown(files, "status", status_sql).withColumn(
        "body", F.expr(f"IF({REJECTED}, body, NULL)")
    )


def explode_entries(validated_files: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode accepted files into one row per entry, with `file_id`, `fetched_at`, `extra_columns` and `position`."""
    file_columns = ["file_id", "fetched_at", *extra_columns]
    entries = validated_files.where("status = 'ok'").selectExpr(
        *file_columns, "posexplode(entries) AS (position, entry)"
    )
    return entries.selectExpr(*file_columns, "position", "entry.*")
