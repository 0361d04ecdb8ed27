"""Daily load and backfill jobs for price files."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.jobs.bulk import extend_calendar
from tickerloom.jobs.intake import fail_if_any, quarantine
from tickerloom.jobs.maintenance import PRICE_STAR_SCHEMA, maintain
from tickerloom.jobs.progress import get_high_water_marks, price_progress
from tickerloom.session import run_concurrently, materialize
from tickerloom.sources.documents import ACCEPTED
from tickerloom.sources.landing import (
    QUOTES,
    get_latest_records,
    get_latest_files,
    read_feed,
)
from tickerloom.sources.quotes import FILE_KIND_SQL, screen_quote_files
from tickerloom.warehouse.merge import MergeResult, MergeMode, append, merge
from tickerloom.warehouse.schema import DIM_METADATA, STOCK_PRICES, TableSpec
from tickerloom.warehouse.store import Warehouse

# Symbols skipped by the latest price job, with the status of their price and company files ("missing" if absent).
SKIPPED_SYMBOLS = TableSpec(
    "skipped_symbols",
    dict(symbol="string", price_file="string", company_file="string"),
    key=("symbol",),
)


def load_daily_prices(
    warehouse: Warehouse,
    landing: str,
    symbols: Collection[str] | None = None,
    strict: bool = False,
) -> MergeResult:
    """Append the bars in each symbol's latest download that are dated after its high-water mark.

    Corrections and historical gaps are handled by `reprocess_prices`. Company metadata is upserted only for symbols
    with new bars. The three star schema tables are then compacted, and their statistics and high-water marks updated.
    """
    validated_files = _validate_selected_files(
        warehouse, landing, symbols, strict, by_snapshot_date=False
    )
    price_table = warehouse.table(STOCK_PRICES)
    version = price_table.version()
    updated_symbols = materialize(
        _get_loadable_symbols(validated_files)
        .join(get_high_water_marks(warehouse), "symbol", "left")
        .withColumn(
            "bars", F.expr("filter(bars, bar -> mark IS NULL OR bar.date > mark)")
        )
        .where("size(bars) > 0")
    )
    _write_dimensions_and_reports(
        warehouse, validated_files, symbols, updated_symbols, MergeMode.INCOMING_WINS
    )
    merge_result = append(price_table, _explode_bars(updated_symbols), version)
    maintain(warehouse)
    price_progress(warehouse)
    return merge_result


def reprocess_prices(
    warehouse: Warehouse,
    landing: str,
    symbols: Collection[str] | None = None,
    mode: MergeMode = MergeMode.STORED_WINS,
    strict: bool = False,
) -> MergeResult:
    """Backfill gaps by merging all bars from each symbol's latest dated snapshot, regardless of their age."""
    validated_files = _validate_selected_files(
        warehouse, landing, symbols, strict, by_snapshot_date=True
    )
    loadable_symbols = materialize(_get_loadable_symbols(validated_files))
    _write_dimensions_and_reports(
        warehouse, validated_files, symbols, loadable_symbols, mode
    )
    return merge(warehouse.table(STOCK_PRICES), _explode_bars(loadable_symbols), mode)


def _validate_selected_files(
    warehouse: Warehouse,
    landing: str,
    symbols: Collection[str] | None,
    strict: bool,
    by_snapshot_date: bool,
) -> DataFrame:
    """Parse and validate only the latest price file and company file per symbol, with no fallback to older files."""
    warehouse.create(*PRICE_STAR_SCHEMA)
    files = read_feed(warehouse.spark, landing, QUOTES, symbols).selectExpr(
        "*", f"{FILE_KIND_SQL} AS kind"
    )
    order_by = (
        [F.expr("IF(kind = 'prices', path, NULL)").desc()] if by_snapshot_date else []
    )
    latest_files = get_latest_files(
        files.where("kind != 'stray'"), "symbol", "kind", preferring=order_by
    ).drop("kind")
    validated_files = materialize(screen_quote_files(latest_files))
    if strict:
        fail_if_any(
            _get_skipped_symbols(validated_files, symbols),
            "Some symbols have missing or rejected files",
        )
    return validated_files


def _get_loadable_symbols(validated_files: DataFrame) -> DataFrame:
    """Return `bars`, `company` and company file metadata for each symbol with accepted price and company files."""
    accepted_files = validated_files.where(ACCEPTED)
    prices = accepted_files.where("kind = 'prices'").selectExpr(
        "symbol", "entries AS bars"
    )
    companies = accepted_files.where("kind = 'company'").select(
        "symbol", "company", "fetched_at", "file_id"
    )
    # Force a sort-merge join: Spark underestimates the size of the bar arrays and might broadcast them.
    return prices.join(companies.hint("merge"), "symbol")


def _explode_bars(loadable_symbols: DataFrame) -> DataFrame:
    return loadable_symbols.selectExpr("symbol", "inline(bars)")


def _write_dimensions_and_reports(
    warehouse: Warehouse,
    validated_files: DataFrame,
    symbols: Collection[str] | None,
    loadable_symbols: DataFrame,
    mode: MergeMode,
) -> None:
    """Write dimensions and reports before the bars, so that a retry after a failure in between loads the same bars."""
    companies = get_latest_records(
        loadable_symbols.select("company.*", "fetched_at", "file_id"), "symbol"
    )
    run_concurrently(
        warehouse.spark,
        lambda: extend_calendar(warehouse, _explode_bars(loadable_symbols)),
        lambda: merge(warehouse.table(DIM_METADATA), companies, mode),
        lambda: quarantine(warehouse, QUOTES, validated_files),
        lambda: warehouse.table(SKIPPED_SYMBOLS).overwrite(
            _get_skipped_symbols(validated_files, symbols)
        ),
    )


def _get_skipped_symbols(
    validated_files: DataFrame, symbols: Collection[str] | None
) -> DataFrame:
    statuses = validated_files.select("symbol", "kind", "status")
    if symbols:
        requested = validated_files.sparkSession.createDataFrame(
            [(symbol,) for symbol in symbols], "symbol string"
        )
        statuses = statuses.unionByName(requested, allowMissingColumns=True)
    return (
        statuses.groupBy("symbol")
        .agg(
            F.expr(
                "coalesce(max(status) FILTER (WHERE kind = 'prices'), 'missing') AS price_file"
            ),
            F.expr(
                "coalesce(max(status) FILTER (WHERE kind = 'company'), 'missing') AS company_file"
            ),
        )
        .where("price_file NOT IN ('ok', 'empty') OR company_file != 'ok'")
    )


def daily_price_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily load and return the price table, with `is_new` flagging the loaded bars."""
    warehouse = Warehouse.scratch(spark, data_dir, STOCK_PRICES, DIM_METADATA)
    return load_daily_prices(warehouse, data_dir).with_is_new()


def price_reprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the backfill and return the price table, with `is_new` flagging the loaded bars."""
    warehouse = Warehouse.scratch(spark, data_dir, STOCK_PRICES, DIM_METADATA)
    return reprocess_prices(warehouse, data_dir).with_is_new()
