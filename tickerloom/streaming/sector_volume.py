"""Aggregate volume by sector over a stream of staged lines, where a correction replaces the earlier volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickerloom.operators.returns import with_sector
from tickerloom.session import run_concurrently, materialize
from tickerloom.sources.staged import get_latest_staged_lines
from tickerloom.sources.tables import stream_table
from tickerloom.streaming.line_log import (
    LOGGED_COLUMNS,
    get_current_bars,
    line_log_spec,
)
from tickerloom.streaming.runner import start_stream
from tickerloom.warehouse.merge import insert_new_rows, upsert
from tickerloom.warehouse.schema import DIM_METADATA, TableSpec
from tickerloom.warehouse.store import Warehouse

VOLUME_LINES = line_log_spec("sector_volume_lines")
LIVE_SECTOR_VOLUME = TableSpec(
    "live_sector_volume",
    dict(sector="string", date="date", symbol_count="bigint", total_volume="bigint"),
    key=("date",),
    sort=("date", "sector"),
)


def follow_sector_volume(
    warehouse: Warehouse, lines: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains the symbol count and total volume per sector and date."""
    return start_stream(
        warehouse,
        "sector_volume",
        lines.select(*LOGGED_COLUMNS),
        update_sector_volume,
        every,
    )


def update_sector_volume(warehouse: Warehouse, lines: DataFrame) -> None:
    """Recompute totals for the dates in the batch. Overwriting them instead of adding deltas keeps this idempotent."""
    log, lines = warehouse.table(VOLUME_LINES), materialize(
        get_latest_staged_lines(lines)
    )
    totals = (
        with_sector(
            get_current_bars(log, lines, dated_rows=lines), warehouse.read(DIM_METADATA)
        )
        .groupBy("sector", "date")
        .agg(F.count("*").alias("symbol_count"), F.sum("volume").alias("total_volume"))
    )
    run_concurrently(
        warehouse.spark,
        lambda: insert_new_rows(log, lines),
        lambda: upsert(warehouse.table(LIVE_SECTOR_VOLUME), totals),
    )


def stream_sector_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all staged lines and return the symbol count and total volume per sector and date."""
    warehouse = Warehouse.scratch(spark, data_dir, DIM_METADATA)
    follow_sector_volume(
        warehouse, stream_table(spark, data_dir, "staging_stock_prices")
    ).awaitTermination()
    return warehouse.read(LIVE_SECTOR_VOLUME)
