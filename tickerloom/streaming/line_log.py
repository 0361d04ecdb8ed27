"""An append-only log of staged lines, used to look up the current version of any bar."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickerloom.operators.joins import join_calendar
from tickerloom.sources.staged import get_latest_staged_lines
from tickerloom.warehouse.schema import TableSpec
from tickerloom.warehouse.table import Table

LOGGED_COLUMNS = dict(
    symbol="string",
    date="date",
    close_price="double",
    volume="bigint",
    staged_at="timestamp_ntz",
    line_id="bigint",
)


def line_log_spec(name: str) -> TableSpec:
    """Build the table spec for a line log. Streams progress independently, so each needs its own log."""
    return TableSpec(
        name,
        LOGGED_COLUMNS,
        key=("date", "line_id"),
        date_column="date",
        period="month",
    )


def get_current_bars(
    log: Table, incoming_lines: DataFrame, dated_rows: DataFrame
) -> DataFrame:
    """Return the latest line per bar across the log and `incoming_lines`, for the dates in `dated_rows`."""
    dates = dated_rows.select("date").distinct()
    lines = log.read(log.folders_for(dates)).unionByName(
        incoming_lines.select(*LOGGED_COLUMNS)
    )
    return get_latest_staged_lines(join_calendar(lines, dates, "left_semi"))
