"""Post-load refresh of an existing warehouse."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.jobs.build import build_models
from tickerloom.jobs.bulk import extend_calendar, load_staged_prices, read_staged_lines
from tickerloom.jobs.catalog import compute_catalog_statistics
from tickerloom.jobs.companies import load_companies
from tickerloom.jobs.filings import load_filings
from tickerloom.jobs.macro import load_macros
from tickerloom.jobs.maintenance import PRICE_STAR_SCHEMA
from tickerloom.jobs.news import load_news
from tickerloom.jobs.progress import price_progress
from tickerloom.jobs.setup import set_up
from tickerloom.operators.rows import union_all
from tickerloom.plans.models import MODEL_TABLES
from tickerloom.session import run_concurrently
from tickerloom.sources.json_lines import stage_json_lines
from tickerloom.sources.tables import read_table
from tickerloom.warehouse.changes import Bookmark
from tickerloom.warehouse.schema import STOCK_PRICES, TableSpec
from tickerloom.warehouse.store import Warehouse


def refresh(warehouse: Warehouse) -> None:
    """Propagate newly loaded data to the calendar, catalog statistics, high-water marks and models.

    Each step detects its own pending changes, so nothing is written when there is no new input.
    """
    warehouse.register()
    bookmark = Bookmark(warehouse, "calendar")
    change = bookmark.change_of(STOCK_PRICES)
    if change.added:
        extend_calendar(warehouse, change.table.read(change.added))
    compute_catalog_statistics(warehouse, PRICE_STAR_SCHEMA)
    bookmark.move({STOCK_PRICES.name: change.table.version().folders})
    price_progress(warehouse)
    build_models(warehouse)


def profile_models(spark: SparkSession) -> DataFrame:
    """Profile the double columns of each materialized model, read through the catalog.

    Returns the row count, non-null count and sum of absolute values per model, sector, month and column.
    """

    def profile_table(spec: TableSpec) -> DataFrame:
        column_stats_sql = ", ".join(
            f"struct('{name}' AS column_name, count(*) AS row_count, count({name}) AS value_count, "
            f"coalesce(sum(abs({name})), 0) AS absolute_sum)"
            for name, data_type in spec.columns.items()
            if data_type == "double"
        )
        return (
            spark.table(spec.name)
            .groupBy("sector", F.trunc(spec.date_column, "month").alias("month_start"))
            .agg(F.expr(f"array({column_stats_sql}) AS per_column"))
            .selectExpr(
                f"'{spec.name}' AS model", "sector", "month_start", "inline(per_column)"
            )
        )

    return union_all(map(profile_table, MODEL_TABLES))


def warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse, run all five loads, refresh it and return a profile of its models."""
    warehouse = Warehouse.scratch(spark)
    set_up(warehouse, data_dir)
    build_models(warehouse)
    staged_prices = read_staged_lines(
        spark, stage_json_lines(read_table(spark, data_dir, "staging_stock_prices"))
    )
    run_concurrently(
        spark,
        partial(load_staged_prices, warehouse, staged_prices),
        partial(
            load_news,
            warehouse,
            data_dir,
            read_table(spark, data_dir, "sentiment_lexicon"),
        ),
        *(
            partial(loader, warehouse, data_dir)
            for loader in (load_companies, load_filings, load_macros)
        ),
    )
    refresh(warehouse)
    return profile_models(spark)
