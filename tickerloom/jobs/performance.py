"""Incremental updates to the daily performance mart."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.jobs.bulk import load_staged_prices
from tickerloom.jobs.progress import read_bars_since, price_progress
from tickerloom.operators.joins import broadcast_if_small, join_null_safe
from tickerloom.operators.returns import filter_after_high_water_marks, high_water_marks
from tickerloom.plans.marts import (
    daily_performance,
    incremental_daily_performance,
    enrich_prices,
)
from tickerloom.plans.models import DAILY_PERFORMANCE
from tickerloom.plans.staging import normalise_companies
from tickerloom.sources.tables import read_table
from tickerloom.warehouse.changes import Bookmark
from tickerloom.warehouse.merge import MergeResult, append, upsert
from tickerloom.warehouse.schema import DIM_METADATA, STOCK_PRICES
from tickerloom.warehouse.store import Warehouse


def extend_performance(warehouse: Warehouse) -> MergeResult:
    """Append rows dated after each symbol's high-water mark, or run a full load if the mart is empty.

    Only price folders written since the last run are scanned for new dates. The high-water marks come from the mart's
    partitions, starting at the earliest affected month, so a run interrupted before advancing its bookmark can be
    retried without creating duplicates.
    """
    mart = warehouse.table(DAILY_PERFORMANCE)
    bookmark = Bookmark(warehouse, "extend_performance")
    version = mart.version()
    change = bookmark.change_of(STOCK_PRICES)
    if not version.folders:
        new_rows = daily_performance(
            _enrich_with_companies(warehouse, change.table.read(change.now))
        )
    elif change.added:
        first_month = min(
            date.fromisoformat(folder.period) if folder.period else date.min
            for folder in change.added
        )
        watermarks = high_water_marks(mart.read(mart.folders_since(first_month)))
        new_bars = filter_after_high_water_marks(
            change.table.read(change.added), watermarks
        )
        start_dates = broadcast_if_small(
            new_bars.groupBy("symbol").agg(F.min("date").alias("since"))
        )
        bars = read_bars_since(warehouse, price_progress(warehouse), start_dates)
        new_rows = (
            daily_performance(_enrich_with_companies(warehouse, bars))
            .join(start_dates, "symbol")
            .where("date >= since")
        )
    else:
        return MergeResult(mart, (), version.folders)
    merge_result = append(mart, new_rows, version)
    bookmark.move({STOCK_PRICES.name: change.now})
    return merge_result


def repair_performance(
    warehouse: Warehouse, merged_bars: DataFrame | None = None
) -> MergeResult:
    """Recompute each symbol's mart rows from the first date with a missing bar or a mismatched close.

    `merged_bars` limits the comparison to the bars just merged into the price table; by default all are compared.
    """
    mart = warehouse.table(DAILY_PERFORMANCE)
    prices = warehouse.read(STOCK_PRICES)
    source_bars, mart_rows = prices, mart.read()
    if merged_bars is not None:
        source_bars = merged_bars
        mart_rows = mart.read(mart.folders_for(source_bars)).join(
            source_bars, ["symbol", "date"], "left_semi"
        )
    changed_bars = join_null_safe(
        source_bars, mart_rows, ["symbol", "date", "close_price"], "left_anti"
    )
    watermarks = broadcast_if_small(
        changed_bars.groupBy("symbol").agg(F.date_sub(F.min("date"), 1).alias("mark"))
    )
    affected_prices = _enrich_with_companies(
        warehouse, prices.join(watermarks, "symbol", "left_semi")
    )
    return upsert(mart, incremental_daily_performance(affected_prices, watermarks))


def _enrich_with_companies(warehouse: Warehouse, prices: DataFrame) -> DataFrame:
    return enrich_prices(prices, normalise_companies(warehouse.read(DIM_METADATA)))


def daily_performance_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart, load the new staged prices and return the updated mart, with `is_new` flagging appended rows."""
    warehouse = Warehouse.scratch(spark, data_dir, STOCK_PRICES, DIM_METADATA)
    extend_performance(warehouse)
    load_staged_prices(
        warehouse, read_table(spark, data_dir, "staging_stock_prices"), skip_late=True
    )
    return extend_performance(warehouse).with_is_new()


def daily_performance_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mart rows recomputed after merging the staged bars, including late-arriving and corrected ones."""
    warehouse = Warehouse.scratch(spark, data_dir, STOCK_PRICES, DIM_METADATA)
    extend_performance(warehouse)
    merge_result = load_staged_prices(
        warehouse, read_table(spark, data_dir, "staging_stock_prices")
    )
    return repair_performance(warehouse, merge_result.loaded()).loaded()
