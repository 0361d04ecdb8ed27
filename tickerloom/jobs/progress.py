"""State table holding each symbol's high-water mark and the closes needed to process its next bars incrementally.

Daily jobs read one row per symbol from it instead of scanning the price history. It is updated on access from the price
folders written since its last update, so it stays correct regardless of which job loaded them or where a job failed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.operators.joins import broadcast_if_small
from tickerloom.operators.returns import high_water_marks
from tickerloom.plans.marts import LONGEST_WINDOW
from tickerloom.warehouse.changes import Bookmark, TableChange
from tickerloom.warehouse.schema import STOCK_PRICES, TableSpec
from tickerloom.warehouse.store import Warehouse

# Retain one lookback window for new bars, and a second so that correcting a recent bar also avoids a history scan.
RECENT_BARS = 2 * LONGEST_WINDOW
MIN_DATE_LITERAL = "DATE '0001-01-01'"

# `closes` holds the symbol's first bar and its most recent bars, sorted by date.
PRICE_PROGRESS = TableSpec(
    "price_progress",
    dict(
        symbol="string",
        mark="date",
        closes="array<struct<date date, close_price double>>",
    ),
    key=("symbol",),
)


def price_progress(warehouse: Warehouse) -> DataFrame:
    """Sync the progress table with the price table and return it."""
    table = warehouse.table(PRICE_PROGRESS)
    bookmark = Bookmark(warehouse, PRICE_PROGRESS.name)
    change = bookmark.change_of(STOCK_PRICES)
    if not change.happened:
        return table.read()
    if change.is_traceable() and not _has_deleted_bars(change):
        previous_progress = table.read()
        folders = change.added
    else:
        previous_progress = table.read([])
        folders = change.now
    progress = table.overwrite(
        _update_progress(previous_progress, change.table.read(folders))
    )
    bookmark.move({STOCK_PRICES.name: change.now})
    return progress


def get_high_water_marks(warehouse: Warehouse) -> DataFrame:
    """Return the latest price date per `symbol` as `mark`, scanning the history only if no progress table exists."""
    if not warehouse.table(PRICE_PROGRESS).exists():
        return high_water_marks(warehouse.read(STOCK_PRICES))
    return price_progress(warehouse).select("symbol", "mark")


def read_bars_since(
    warehouse: Warehouse, progress: DataFrame, start_dates: DataFrame
) -> DataFrame:
    """Read bars on or after `since` for each `symbol` in `start_dates`, plus the lookback needed for rolling metrics.

    Lookback bars come from `progress` and carry only a close, which avoids reading older partitions. A symbol's full
    history is read only if `progress` does not go back far enough to cover the lookback.
    """
    has_lookback = f"size(earlier) > {LONGEST_WINDOW} OR size(closes) <= {RECENT_BARS}"
    read_plan = broadcast_if_small(
        progress.join(start_dates, "symbol")
        .selectExpr(
            "symbol", "closes", "filter(closes, bar -> bar.date < since) AS earlier"
        )
        .selectExpr(
            "symbol", "closes", f"IF({has_lookback}, earlier, array()) AS remembered"
        )
        .selectExpr(
            "symbol", "remembered", "get(closes, size(remembered)).date AS read_from"
        )
    )
    price_table = warehouse.table(STOCK_PRICES)
    bars = price_table.read(
        price_table.folders_since(read_plan.agg(F.min("read_from")).first()[0])
    )
    bars = (
        bars.join(read_plan.drop("remembered"), "symbol")
        .where("date >= read_from")
        .drop("read_from")
    )
    return bars.unionByName(
        read_plan.selectExpr("symbol", "inline(remembered)"), allowMissingColumns=True
    )


def _has_deleted_bars(change: TableChange) -> bool:
    """Return whether the change deleted any bars.

    Loads only insert and update bars. After a delete, older bars would be needed to refill the lookback window.
    """
    deleted = change.table.read(change.removed).join(
        change.table.read(change.added), ["symbol", "date"], "left_anti"
    )
    return bool(change.removed) and not deleted.isEmpty()


def _update_progress(previous_progress: DataFrame, bars: DataFrame) -> DataFrame:
    previous_closes = previous_progress.selectExpr(
        "symbol", "inline(closes)", "false AS is_current"
    )
    return (
        previous_closes.unionByName(
            bars.selectExpr("symbol", "date", "close_price", "true AS is_current")
        )
        .repartition("symbol")
        .groupBy("symbol", "date")
        .agg(F.max_by("close_price", "is_current").alias("close_price"))
        .groupBy("symbol")
        .agg(
            F.max("date").alias("mark"),
            F.expr("sort_array(collect_list(struct(date, close_price))) AS closes"),
        )
        .selectExpr("symbol", "mark", "explode(array(closes)) AS bars")
        .selectExpr(
            "symbol",
            "mark",
            f"filter(bars, (bar, n) -> n = 0 OR n >= size(bars) - {RECENT_BARS}) AS closes",
        )
    )
