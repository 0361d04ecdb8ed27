"""Date and calendar helpers, all independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum expected gap in days until the next trading day, allowing for weekends and holidays.
MAX_DAYS_TO_NEXT_BAR = 4


def calendar_attributes(date_col: str = "date") -> list[Column]:
    """Return the day, month, year, quarter, weekday (Monday is 0) and ISO week of a date column."""
    return [
        F.dayofmonth(date_col).alias("day"),
        F.month(date_col).alias("month"),
        F.year(date_col).alias("year"),
        F.quarter(date_col).alias("quarter"),
        F.weekday(date_col).alias("day_of_week"),
        F.weekofyear(date_col).alias("week_of_year"),
    ]


def build_date_dimension(df: DataFrame) -> DataFrame:
    """Build a date dimension with one row per distinct `date` in `df`."""
    return df.select("date").distinct().select("date", *calendar_attributes())


def explode_date_range(date_col: str, before: int = 0, after: int = 0) -> str:
    """Return SQL that explodes a date into one row per day, from `before` days earlier through `after` days later."""
    date_exprs = [
        f"date_add({date_col}, {offset})" for offset in range(-before, after + 1)
    ]
    return f"explode(array({', '.join(date_exprs)}))"


def lag_months(column: str, months: int, partition_key: str) -> str:
    """Return SQL that lags `column` by `months` calendar months of `month_start`; null if that month has no row."""
    month_index = "12 * year(month_start) + month(month_start)"
    frame = f"RANGE BETWEEN {months} PRECEDING AND {months} PRECEDING"
    return f"max({column}) OVER (PARTITION BY {partition_key} ORDER BY {month_index} {frame})"


def epoch_minutes(timestamp_col: str) -> Column:
    """Convert a TIMESTAMP_NTZ to whole minutes since the Unix epoch."""
    return F.expr(
        f"({timestamp_col} - TIMESTAMP_NTZ '1970-01-01 00:00:00') div INTERVAL 1 MINUTE"
    )


def date_span(date_col: str | None) -> list[str]:
    """Return SQL aggregates for `first_date` and `last_date`; both are null if no date column is given."""
    date_col = date_col or "date(NULL)"
    return [f"min({date_col}) AS first_date", f"max({date_col}) AS last_date"]
