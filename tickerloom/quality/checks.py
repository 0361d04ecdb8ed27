"""Data quality check definitions. Nulls pass every check except `not_null`; empty strings do not count as null."""

from __future__ import annotations

from dataclasses import dataclass

from tickerloom.warehouse.schema import DIM_METADATA, MACROS, STOCK_PRICES

# Sector names accepted by the warehouse, after case normalisation.
ACCEPTED_SECTORS = (
    "Technology",
    "Consumer Cyclical",
    "Communication Services",
    "Consumer Discretionary",
    "Financials",
    "Healthcare",
    "Energy",
    "Industrials",
    "Materials",
    "Real Estate",
    "Utilities",
)
UNACCEPTED_SECTOR = f"sector NOT IN {ACCEPTED_SECTORS}"

BAR_VIOLATION_CONDITIONS = {
    "negative_price": "least(open_price, high, low, close_price) < 0",
    "high_below_low": "high < low",
    "negative_volume": "volume < 0",
}

WHOLE_ROW = "*"


@dataclass(frozen=True)
class RowCheck:
    """Row-level check that counts rows matching the SQL predicate `violated`."""

    model: str
    rule: str
    column: str
    violated: str


@dataclass(frozen=True)
class Unique:
    """Uniqueness check that counts values occurring more than once."""

    model: str
    column: str
    rule: str = "unique"


@dataclass(frozen=True)
class Relationship:
    """Referential integrity check that counts rows with no match in the same column of the `parent` model."""

    model: str
    column: str
    parent: str
    rule: str = "relationships"


Check = RowCheck | Unique | Relationship


def not_null(model: str, *columns: str) -> list[RowCheck]:
    return [
        RowCheck(model, "not_null", column, f"{column} IS NULL") for column in columns
    ]


_PERFORMANCE_MART = "mart_daily_stock_performance"

CHECKS: tuple[Check, ...] = (
    *not_null("stg_stock_prices", *STOCK_PRICES.columns, "loaded_at"),
    *(
        RowCheck("stg_stock_prices", rule, WHOLE_ROW, condition)
        for rule, condition in BAR_VIOLATION_CONDITIONS.items()
    ),
    *not_null("stg_company_metadata", *DIM_METADATA.columns, "loaded_at"),
    Unique("stg_company_metadata", "symbol"),
    RowCheck("stg_company_metadata", "accepted_values", "sector", UNACCEPTED_SECTOR),
    *not_null("stg_fundamentals", "symbol", "period_end_date", "metric", "loaded_at"),
    *not_null("stg_macro_indicators", *MACROS.columns, "loaded_at"),
    *not_null(
        "stg_news_sentiment",
        "symbol",
        "date",
        "headline",
        "sentiment_score",
        "url",
        "loaded_at",
    ),
    Unique("stg_news_sentiment", "url"),
    *not_null(
        "int_stock_prices_enriched",
        "symbol",
        "date",
        "company_name",
        "sector",
        "close_price",
        "first_close",
    ),
    *not_null(
        _PERFORMANCE_MART,
        "symbol_date",
        "symbol",
        "date",
        "company_name",
        "sector",
        "close_price",
    ),
    Unique(_PERFORMANCE_MART, "symbol_date"),
    Relationship(_PERFORMANCE_MART, "symbol", parent="stg_company_metadata"),
    RowCheck(
        _PERFORMANCE_MART,
        "missing_cumulative_return",
        WHOLE_ROW,
        "cumulative_return IS NULL AND close_price IS NOT NULL",
    ),
    *not_null("mart_sector_volume_summary", "sector", "date", "total_volume"),
    *not_null("mart_fundamental_metrics", "symbol", "period_end_date"),
    *not_null(
        "mart_macro_stock_correlation",
        "symbol",
        "date",
        "sector",
        "daily_return",
        "close_price",
    ),
    *not_null(
        "mart_sentiment_vs_returns",
        "symbol",
        "date",
        "avg_sentiment_score",
        "headline_count",
    ),
)
