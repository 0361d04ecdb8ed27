"""Definitions of the eleven models: their dependencies and materializations."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cache

from pyspark.sql import DataFrame

from tickerloom.plans import marts
from tickerloom.plans.staging import normalise_companies, with_loaded_at
from tickerloom.sources.filings import METRICS
from tickerloom.warehouse.schema import CALENDAR_VALUES, STOCK_PRICES, TableSpec

# Resolves a table or model name to its DataFrame.
RelationResolver = Callable[[str], DataFrame]


@dataclass(frozen=True)
class Model:
    """A model that applies `plan` to the relations named in `inputs`. Without a `table`, it is a staging view."""

    name: str
    inputs: tuple[str, ...]
    plan: Callable[..., DataFrame] = lambda df: df
    table: TableSpec | None = None
    incremental: bool = False

    @property
    def materialized(self) -> str:
        return (
            "view"
            if self.table is None
            else "incremental" if self.incremental else "table"
        )

    def rows(self, resolver: RelationResolver, run_time: datetime) -> DataFrame:
        df = self.plan(*map(resolver, self.inputs))
        return (
            with_loaded_at(df, run_time)
            if self.table is None
            else df.selectExpr(*self.table.columns)
        )


def _double_columns(*names: str) -> Mapping[str, str]:
    return dict.fromkeys(names, "double")


_SYMBOL_DATE_COLUMNS = dict(symbol="string", date="date")
_COMPANY_COLUMNS = dict(company_name="string", sector="string")
_MONTHLY_PARTITIONING = dict(date_column="date", period="month")

ENRICHED_PRICES = TableSpec(
    "int_stock_prices_enriched",
    {
        **STOCK_PRICES.columns,
        **_COMPANY_COLUMNS,
        **CALENDAR_VALUES,
        **_double_columns("daily_return", "first_close"),
    },
    key=("symbol", "date"),
    **_MONTHLY_PARTITIONING,
)
# `symbol_date` is the concatenated key. Merges match on `symbol` and `date` instead, to prune monthly partitions.
DAILY_PERFORMANCE = TableSpec(
    "mart_daily_stock_performance",
    {
        "symbol_date": "string",
        **_SYMBOL_DATE_COLUMNS,
        **_COMPANY_COLUMNS,
        **_double_columns(
            "close_price",
            "daily_return",
            "sma_5",
            "sma_20",
            "volatility_21",
            "cumulative_return",
        ),
    },
    key=("symbol", "date"),
    **_MONTHLY_PARTITIONING,
)
SECTOR_VOLUMES = TableSpec(
    "mart_sector_volume_summary",
    dict(
        sector="string", date="date", total_volume="bigint", avg_daily_return="double"
    ),
    key=("sector", "date"),
    date_column="date",
    period="year",
)
FUNDAMENTAL_RATIOS = TableSpec(
    "mart_fundamental_metrics",
    {
        **dict(symbol="string", period_end_date="date", form_type="string"),
        **_double_columns(*METRICS.values()),
        **_COMPANY_COLUMNS,
        **_double_columns("revenue_yoy_growth", "debt_to_assets"),
    },
    key=("symbol", "period_end_date", "form_type"),
    date_column="period_end_date",
    period="year",
)
MACRO_OVERLAY = TableSpec(
    "mart_macro_stock_correlation",
    {
        **_SYMBOL_DATE_COLUMNS,
        "sector": "string",
        **_double_columns("daily_return", "close_price", *marts.INDICATORS.values()),
    },
    key=("symbol", "date"),
    **_MONTHLY_PARTITIONING,
)
SENTIMENT_AND_RETURNS = TableSpec(
    "mart_sentiment_vs_returns",
    {
        **_SYMBOL_DATE_COLUMNS,
        **dict(avg_sentiment_score="double", headline_count="bigint", sector="string"),
        **_double_columns("daily_return", "close_price", "next_day_return"),
    },
    key=("symbol", "date"),
    **_MONTHLY_PARTITIONING,
)


def _table_model(
    table: TableSpec,
    plan: Callable[..., DataFrame],
    *inputs: str,
    incremental: bool = False,
) -> Model:
    return Model(table.name, inputs, plan, table, incremental)


# Listed in dependency order. The fundamentals mart reports raw sector names, so it reads `dim_metadata` directly.
MODELS = {
    model.name: model
    for model in (
        Model("stg_stock_prices", ("stock_prices",)),
        Model("stg_company_metadata", ("dim_metadata",), normalise_companies),
        Model("stg_fundamentals", ("fundamentals",)),
        Model("stg_macro_indicators", ("macros",)),
        Model("stg_news_sentiment", ("news_sentiment",)),
        _table_model(
            ENRICHED_PRICES,
            marts.enrich_prices,
            "stg_stock_prices",
            "stg_company_metadata",
        ),
        _table_model(
            DAILY_PERFORMANCE,
            marts.daily_performance,
            ENRICHED_PRICES.name,
            incremental=True,
        ),
        _table_model(SECTOR_VOLUMES, marts.sector_volumes, ENRICHED_PRICES.name),
        _table_model(
            FUNDAMENTAL_RATIOS,
            marts.fundamental_ratios,
            "stg_fundamentals",
            "dim_metadata",
        ),
        _table_model(
            MACRO_OVERLAY,
            marts.macro_overlay,
            ENRICHED_PRICES.name,
            "stg_macro_indicators",
        ),
        _table_model(
            SENTIMENT_AND_RETURNS,
            marts.sentiment_and_returns,
            "stg_news_sentiment",
            ENRICHED_PRICES.name,
        ),
    )
}
MODEL_TABLES = tuple(model.table for model in MODELS.values() if model.table)


def build_model_plans(input_dfs: Mapping[str, DataFrame]) -> RelationResolver:
    """Return a resolver that builds each model as one plan over `input_dfs`, so Catalyst can prune across models."""
    run_time = datetime.now(UTC)

    @cache
    def resolve_relation(name: str) -> DataFrame:
        return (
            input_dfs[name]
            if name in input_dfs
            else MODELS[name].rows(resolve_relation, run_time)
        )

    return resolve_relation


def tables_behind(name: str) -> set[str]:
    """Return the warehouse source tables that a model depends on, directly or transitively."""
    return (
        set().union(*map(tables_behind, MODELS[name].inputs))
        if name in MODELS
        else {name}
    )
