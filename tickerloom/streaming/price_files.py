"""Ingest price files as they land, keeping the latest download of each bar regardless of arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickerloom.jobs.intake import quarantine
from tickerloom.operators.joins import join_null_safe
from tickerloom.operators.rows import spread
from tickerloom.session import run_concurrently, materialize
from tickerloom.sources.landing import QUOTES, get_latest_records, stream_feed
from tickerloom.sources.quotes import IS_PRICE_FILE, extract_bars, screen_quote_files
from tickerloom.streaming.runner import start_stream
from tickerloom.warehouse.merge import append_revisions, upsert
from tickerloom.warehouse.schema import STOCK_PRICES, TableSpec
from tickerloom.warehouse.store import Warehouse

BAR_KEY = ["symbol", "date"]

# Source file lineage for each streamed bar. The latest download is the current source.
BAR_SOURCES = TableSpec(
    "bar_sources",
    dict(symbol="string", date="date", fetched_at="timestamp_ntz", file_id="bigint"),
    key=("symbol", "date"),
    date_column="date",
    period="month",
)


def follow_price_files(
    warehouse: Warehouse, files: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Merge a stream of quote files into the price table."""
    return start_stream(
        warehouse, "price_files", files.where(IS_PRICE_FILE), merge_price_files, every
    )


def merge_price_files(warehouse: Warehouse, files: DataFrame) -> None:
    """Upsert bars that are at least as recent as their recorded source, so a retried batch reapplies them.

    Most bars in a file are already stored. Unchanged bars are skipped, so only a correction rewrites a monthly partition.
    """
    validated_files = materialize(screen_quote_files(spread(files, "file_id")))
    prices = warehouse.table(STOCK_PRICES)
    sources = warehouse.table(BAR_SOURCES)
    bars = extract_bars(validated_files)
    current_sources = _get_latest_bars(sources.read(sources.folders_for(bars)))
    latest_bars = materialize(
        _get_latest_bars(bars)
        .join(
            current_sources.selectExpr(*BAR_KEY, "(fetched_at, file_id) AS source"),
            BAR_KEY,
            "left",
        )
        .where("source IS NULL OR (fetched_at, file_id) >= source")
    )
    changed_bars = join_null_safe(
        latest_bars,
        prices.read(prices.folders_for(latest_bars)),
        STOCK_PRICES.columns,
        "left_anti",
    )
    run_concurrently(
        warehouse.spark,
        lambda: upsert(prices, changed_bars),
        lambda: append_revisions(
            sources,
            latest_bars.where("NOT source <=> (fetched_at, file_id)"),
            _get_latest_bars,
        ),
        lambda: quarantine(warehouse, QUOTES, validated_files),
    )


def read_prices_with_source(warehouse: Warehouse) -> DataFrame:
    """Read the price table, adding the source `file_id` of each streamed bar."""
    sources = _get_latest_bars(warehouse.read(BAR_SOURCES)).drop("fetched_at")
    return warehouse.read(STOCK_PRICES).join(sources, BAR_KEY, "left")


def _get_latest_bars(rows: DataFrame) -> DataFrame:
    return get_latest_records(rows, *BAR_KEY)


def stream_price_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all landed price files into the price table and return the result."""
    warehouse = Warehouse.scratch(spark, data_dir, STOCK_PRICES)
    follow_price_files(
        warehouse, stream_feed(spark, data_dir, QUOTES)
    ).awaitTermination()
    return read_prices_with_source(warehouse)
