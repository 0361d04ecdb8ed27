"""Definitions of the six core tables: schemas, keys and storage layout."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a Spark DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, storage layout and constraints.

    `period` ("month" or "year") partitions the table by `date_column`, so that a merge reads and rewrites only the
    affected partitions. Files are sorted by `sort`, which defaults to the key. `repeats_keys` allows any number of
    rows with the same key, as in imported history.

    Bulk loads enforce the constraints: the key and `required` columns must not be null, absolute numeric values must
    be below their `limits`, and strings are truncated to their `widths`.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    date_column: str | None = None
    period: str | None = None
    sort: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    limits: Mapping[str, float] = field(default_factory=dict)
    widths: Mapping[str, int] = field(default_factory=dict)
    repeats_keys: bool = False

    @property
    def schema(self) -> str:
        return to_ddl(self.columns)

    @property
    def lacks_value(self) -> str:
        """SQL predicate matching rows with a null in a key or required column."""
        return " OR ".join(f"{name} IS NULL" for name in (*self.key, *self.required))

    @property
    def out_of_range(self) -> str:
        """SQL predicate matching rows where a column's absolute value reaches or exceeds its limit."""
        return (
            " OR ".join(
                f"(abs({name}) >= {limit}D) IS TRUE"
                for name, limit in self.limits.items()
            )
            or "false"
        )


BAR_VALUES = dict(
    open_price="double",
    high="double",
    low="double",
    close_price="double",
    volume="bigint",
)
CALENDAR_VALUES = dict(
    day="int",
    month="int",
    year="int",
    quarter="int",
    day_of_week="int",
    week_of_year="int",
)

STOCK_PRICES = TableSpec(
    "stock_prices",
    dict(symbol="string", date="date", **BAR_VALUES),
    key=("symbol", "date"),
    date_column="date",
    period="month",
    sort=("date", "symbol"),
    limits=dict(open_price=1e8, high=1e8, low=1e8, close_price=1e8),
    widths=dict(symbol=20),
)
DIM_DATE = TableSpec(
    "dim_date", dict(date="date", **CALENDAR_VALUES), key=("date",), date_column="date"
)
DIM_METADATA = TableSpec(
    "dim_metadata",
    dict(symbol="string", company_name="string", sector="string"),
    key=("symbol",),
    widths=dict(symbol=20, company_name=255, sector=100),
)
FUNDAMENTALS = TableSpec(
    "fundamentals",
    dict(
        symbol="string",
        period_end_date="date",
        form_type="string",
        metric="string",
        value="double",
        unit="string",
        filed_date="date",
    ),
    key=("symbol", "period_end_date", "metric"),
    date_column="period_end_date",
    period="year",
    required=("form_type",),
    limits=dict(value=1e16),
    widths=dict(symbol=10, form_type=10, metric=50, unit=20),
)
MACROS = TableSpec(
    "macros",
    dict(series_id="string", date="date", value="double"),
    key=("series_id", "date"),
    date_column="date",
    period="year",
    required=("value",),
    limits=dict(value=1e6),
    widths=dict(series_id=20),
    repeats_keys=True,
)
NEWS_SENTIMENT = TableSpec(
    "news_sentiment",
    dict(
        symbol="string",
        date="date",
        headline="string",
        sentiment_score="double",
        source="string",
        url="string",
    ),
    key=("symbol", "url"),
    date_column="date",
    period="month",
    sort=("symbol", "date"),
    required=("date", "headline", "sentiment_score"),
    limits=dict(sentiment_score=10),
    widths=dict(symbol=10, headline=500, source=500, url=500),
    repeats_keys=True,
)

# Tables with their own historical data; the date dimension is derived from the prices.
HISTORY_TABLES = (STOCK_PRICES, DIM_METADATA, FUNDAMENTALS, MACROS, NEWS_SENTIMENT)
CORE_TABLES = (*HISTORY_TABLES, DIM_DATE)
