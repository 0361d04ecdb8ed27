"""Incrementally load a stream of staged lines, which may arrive out of order, using a per-symbol high watermark.

A line's watermark (`mark`) is the latest date stored or staged for its symbol before the line was staged. When a line
arrives out of order, previously processed lines that were staged after it are re-evaluated. This can only advance
watermarks, so a late line stays late, while a loaded line may become late, in which case its bar is retracted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickerloom.functions.dates import epoch_minutes
from tickerloom.operators.joins import (
    clear_output_partitioning,
    join_null_safe,
    join_skewed,
)
from tickerloom.operators.returns import high_water_marks
from tickerloom.session import run_concurrently, materialize
from tickerloom.sources.staged import get_earliest_staged_lines
from tickerloom.sources.tables import STAGED_LINE_COLUMNS, stream_table
from tickerloom.streaming.runner import start_stream
from tickerloom.warehouse.merge import insert_new_rows, upsert, delete_rows
from tickerloom.warehouse.schema import STOCK_PRICES, TableSpec
from tickerloom.warehouse.store import Warehouse
from tickerloom.warehouse.table import Table

# One row per staged line, with its watermark.
WATERMARKED_LINES = TableSpec(
    "marked_lines",
    {**STAGED_LINE_COLUMNS, "staged_on": "date", "mark": "date"},
    key=("line_id", "staged_on"),
    date_column="staged_on",
    period="month",
)
# Late lines, retained for backfill.
LATE_LINES = TableSpec("late_stock_prices", STAGED_LINE_COLUMNS, key=("line_id",))
# The latest date seen per symbol, so that only the first batch has to scan the price table.
SYMBOL_WATERMARKS = TableSpec(
    "symbol_marks", dict(symbol="string", mark="date"), key=("symbol",)
)

# Lines with the same values in these columns are duplicates.
BAR_DEDUP_KEY = ["symbol", "date", "staged_at"]


def follow_staged_bars(
    warehouse: Warehouse, lines: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append bars dated after their watermark to the price table, and route late lines to a separate table."""
    return start_stream(warehouse, "late_bars", lines, route_lines, every)


def route_lines(warehouse: Warehouse, lines: DataFrame) -> None:
    """Route on-time and late lines. Their watermarks are persisted first, so a retried batch is routed identically."""
    log, prices, watermarks_table = map(
        warehouse.table, (WATERMARKED_LINES, STOCK_PRICES, SYMBOL_WATERMARKS)
    )
    lines = materialize(
        lines.distinct().withColumn("staged_on", F.col("staged_at").cast("date"))
    )
    watermarks = (
        watermarks_table.read()
        if watermarks_table.exists()
        else high_water_marks(prices.read())
    )
    logged_lines = log.read(log.folders_since(lines.agg(F.min("staged_on")).first()[0]))
    batch_start_times = lines.groupBy("symbol").agg(F.min("staged_at").alias("since"))
    affected_lines = (
        join_skewed(logged_lines, batch_start_times, "symbol")
        .where("staged_at >= since")
        .drop("since")
    )

    pending_lines = lines.unionByName(affected_lines.drop("mark")).distinct()
    watermarked_lines = materialize(
        _with_watermarks(
            pending_lines,
            _get_initial_watermarks(batch_start_times, affected_lines, watermarks),
        )
    )
    upsert(
        log,
        join_null_safe(
            watermarked_lines, affected_lines, ["line_id", "mark"], "left_anti"
        ),
    )
    seen_dates = watermarks.withColumnRenamed("mark", "date").unionByName(
        lines.select("symbol", "date")
    )
    run_concurrently(
        warehouse.spark,
        lambda: _reconcile_bars(
            prices, watermarked_lines, were_reopened=not affected_lines.isEmpty()
        ),
        lambda: insert_new_rows(
            warehouse.table(LATE_LINES), watermarked_lines.where("date <= mark")
        ),
        lambda: watermarks_table.overwrite(high_water_marks(seen_dates)),
    )


def classify_lines(warehouse: Warehouse) -> DataFrame:
    """Return each line's watermark and `status`: "late", "duplicate" (same dedup key as a lower ID) or "loaded"."""
    lines = warehouse.read(WATERMARKED_LINES)
    min_line_ids = lines.groupBy(*BAR_DEDUP_KEY).agg(F.min("line_id").alias("lowest"))
    return join_skewed(lines, min_line_ids, BAR_DEDUP_KEY).selectExpr(
        "line_id",
        "symbol",
        "date",
        "mark",
        "CASE WHEN date <= mark THEN 'late' WHEN line_id > lowest THEN 'duplicate' ELSE 'loaded' END AS status",
    )


def _get_initial_watermarks(
    batch_start_times: DataFrame, affected_lines: DataFrame, watermarks: DataFrame
) -> DataFrame:
    """Return each batch symbol's `start` watermark: that of its earliest affected line, if any, or its current one."""
    first_affected = (
        clear_output_partitioning(affected_lines)
        .groupBy("symbol")
        .agg(F.min(F.struct("staged_at", "mark")).alias("first"))
    )
    candidate_watermarks = batch_start_times.join(
        first_affected, "symbol", "left"
    ).join(watermarks, "symbol", "left")
    return candidate_watermarks.selectExpr(
        "symbol", "IF(first IS NULL, mark, first.mark) AS start"
    )


def _with_watermarks(lines: DataFrame, initial_watermarks: DataFrame) -> DataFrame:
    """Add `start` and `mark`, computing the watermark once per symbol and staging timestamp.

    The running maximum is computed within each minute and then across minutes, so the size of both windows is bounded
    by time rather than by data volume.
    """
    per_timestamp = lines.groupBy("symbol", "staged_at").agg(
        F.max("date").alias("date")
    )
    per_timestamp = per_timestamp.withColumn("minute", epoch_minutes("staged_at"))
    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    per_minute = (
        per_timestamp.groupBy("symbol", "minute")
        .agg(F.max("date").alias("date"))
        .selectExpr(
            "symbol",
            "minute",
            f"max(date) OVER (PARTITION BY symbol ORDER BY minute {preceding_frame}) AS carried",
        )
        .join(initial_watermarks, "symbol")
    )
    max_within_minute = f"max(date) OVER (PARTITION BY symbol, minute ORDER BY staged_at {preceding_frame})"
    watermarks = per_timestamp.join(per_minute, ["symbol", "minute"]).selectExpr(
        "symbol",
        "staged_at",
        "start",
        f"greatest(start, carried, {max_within_minute}) AS mark",
    )
    return join_skewed(lines, watermarks, ["symbol", "staged_at"])


def _reconcile_bars(
    prices: Table, watermarked_lines: DataFrame, were_reopened: bool
) -> None:
    """Delete bars whose lines are now late or duplicates, and insert bars from on-time lines."""
    on_time_lines = get_earliest_staged_lines(
        watermarked_lines.where("mark IS NULL OR date > mark")
    )
    if were_reopened:
        candidate_bars = (
            watermarked_lines.where("start IS NULL OR date > start")
            .select(*STOCK_PRICES.columns)
            .distinct()
        )
        rejected_bars = join_null_safe(
            candidate_bars, on_time_lines, STOCK_PRICES.columns, "left_anti"
        )
        existing_bars = prices.read(prices.folders_for(rejected_bars))
        bars_to_delete = materialize(
            join_null_safe(
                existing_bars, rejected_bars, STOCK_PRICES.columns, "left_semi"
            )
        )
        if not bars_to_delete.isEmpty():
            delete_rows(prices, bars_to_delete)
    insert_new_rows(prices, on_time_lines)


def stream_late_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all staged lines into the price table and return the load status of each line."""
    warehouse = Warehouse.scratch(spark, data_dir, STOCK_PRICES)
    follow_staged_bars(
        warehouse, stream_table(spark, data_dir, "staging_stock_prices")
    ).awaitTermination()
    return classify_lines(warehouse)
