"""Deduplication of staged price lines: typed bars awaiting merge, possibly with several versions per bar."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.operators.rows import first_row_per_key


def get_earliest_staged_lines(lines: DataFrame) -> DataFrame:
    """Return the earliest staged line for each symbol and date."""
    return first_row_per_key(lines, ["symbol", "date"], ["staged_at", "line_id"])


def get_latest_staged_lines(lines: DataFrame) -> DataFrame:
    """Return the latest staged line for each symbol and date. A null `staged_at` is treated as the oldest."""
    return first_row_per_key(
        lines, ["symbol", "date"], [F.desc_nulls_last("staged_at"), F.desc("line_id")]
    )
