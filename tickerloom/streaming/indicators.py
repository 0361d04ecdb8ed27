"""Maintain the latest indicators per symbol as bars and corrections arrive in any order.

Bars are inserted or updated but never deleted, so a bar that drops out of a symbol's latest 22 is never needed again.
Those 22 bars are the only state, and they are stored in the same row as the indicators computed from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickerloom.operators.rows import first_row_per_key, top_n_per_key
from tickerloom.plans.marts import LONGEST_WINDOW
from tickerloom.sources.staged import get_latest_staged_lines
from tickerloom.sources.tables import stream_table
from tickerloom.streaming.runner import start_stream
from tickerloom.warehouse.merge import append_revisions
from tickerloom.warehouse.schema import STOCK_PRICES, TableSpec
from tickerloom.warehouse.store import Warehouse

# Each batch appends to this table, so a symbol may have several rows. The highest revision is the current one.
INDICATOR_REVISIONS = TableSpec(
    "latest_indicators",
    dict(
        symbol="string",
        date="date",
        **dict.fromkeys(
            ["close_price", "daily_return", "sma_5", "sma_20", "volatility_21"],
            "double",
        ),
        recent_bars="array<struct<date date, close_price double, staged_at timestamp_ntz, line_id bigint>>",
        revision="bigint",
    ),
    key=("symbol",),
)


def follow_indicators(
    warehouse: Warehouse, lines: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Initialize the indicator table from stored prices if it is missing, then stream staged lines into it."""
    table = warehouse.table(INDICATOR_REVISIONS)
    if not table.exists():
        null_staging_columns = [
            "CAST(NULL AS timestamp_ntz) AS staged_at",
            "bigint(NULL) AS line_id",
        ]
        existing_bars = warehouse.read(STOCK_PRICES).selectExpr(
            "*", *null_staging_columns
        )
        table.overwrite(
            _compute_indicators(existing_bars).withColumn("revision", F.lit(0))
        )
    return start_stream(warehouse, "indicators", lines, update_indicators, every)


def update_indicators(warehouse: Warehouse, lines: DataFrame) -> None:
    """Recompute indicators for the symbols in the batch and append them as a new revision."""
    table = warehouse.table(INDICATOR_REVISIONS)
    version = table.version()
    state = _get_latest_revisions(
        table.read(version.folders).join(
            lines.select("symbol").distinct(), "symbol", "left_semi"
        )
    )
    state = state.selectExpr("symbol", "inline(recent_bars)")
    updated_indicators = _compute_indicators(
        get_latest_staged_lines(state.unionByName(lines.select(*state.columns)))
    )
    append_revisions(
        table,
        updated_indicators.withColumn("revision", F.lit(version.number)),
        _get_latest_revisions,
    )


def latest_indicators(warehouse: Warehouse) -> DataFrame:
    """Return the current indicators for each symbol."""
    return _get_latest_revisions(warehouse.read(INDICATOR_REVISIONS)).drop(
        "recent_bars", "revision"
    )


def _get_latest_revisions(rows: DataFrame) -> DataFrame:
    return first_row_per_key(rows, ["symbol"], [F.desc("revision")])


def _compute_indicators(bars: DataFrame) -> DataFrame:
    previous_close = "lead(close_price) OVER (PARTITION BY symbol ORDER BY date DESC)"
    return (
        top_n_per_key(bars, ["symbol"], [F.desc("date")], LONGEST_WINDOW + 1)
        .selectExpr(
            "*", f"try_divide(close_price, {previous_close}) - 1 AS daily_return"
        )
        .groupBy("symbol")
        .agg(
            F.max("date").alias("date"),
            F.max_by("close_price", "date").alias("close_price"),
            F.max_by("daily_return", "date").alias("daily_return"),
            F.expr("avg(close_price) FILTER (WHERE place <= 5) AS sma_5"),
            F.expr("avg(close_price) FILTER (WHERE place <= 20) AS sma_20"),
            F.expr(
                f"stddev_samp(daily_return) FILTER (WHERE place <= {LONGEST_WINDOW}) AS volatility_21"
            ),
            F.expr(
                "sort_array(collect_list(struct(date, close_price, staged_at, line_id))) AS recent_bars"
            ),
        )
    )


def stream_rolling_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all staged lines and return each symbol's latest daily return, moving averages and volatility."""
    warehouse = Warehouse.scratch(spark, data_dir, STOCK_PRICES)
    follow_indicators(
        warehouse, stream_table(spark, data_dir, "staging_stock_prices")
    ).awaitTermination()
    return latest_indicators(warehouse)
