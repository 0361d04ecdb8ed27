"""Incremental refresh of materialized models.

Each model bookmarks the source folders it was built from. A refresh uses the rows changed since then to identify
potentially stale output, recomputes it from as few partitions as possible, and rewrites only partitions that differ.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.jobs.progress import MIN_DATE_LITERAL, read_bars_since, price_progress
from tickerloom.operators.joins import broadcast_if_small
from tickerloom.operators.rows import union_all
from tickerloom.plans import models
from tickerloom.plans.marts import INDICATORS
from tickerloom.plans.models import Model, RelationResolver, build_model_plans
from tickerloom.session import materialize
from tickerloom.warehouse.changes import Bookmark, TableChange, find_differing_groups
from tickerloom.warehouse.schema import (
    DIM_METADATA,
    FUNDAMENTALS,
    MACROS,
    NEWS_SENTIMENT,
    STOCK_PRICES,
)
from tickerloom.warehouse.store import Warehouse
from tickerloom.warehouse.table import (
    Table,
    filter_folders_by_period,
    needs_repartition,
)

# Models refreshed by symbol: each output row depends only on source rows with the same symbol.
SYMBOL_REFRESH_SOURCES = {
    models.ENRICHED_PRICES.name: (STOCK_PRICES, DIM_METADATA),
    models.DAILY_PERFORMANCE.name: (STOCK_PRICES, DIM_METADATA),
    models.FUNDAMENTAL_RATIOS.name: (FUNDAMENTALS, DIM_METADATA),
    models.SENTIMENT_AND_RETURNS.name: (STOCK_PRICES, DIM_METADATA, NEWS_SENTIMENT),
}
# Models refreshed by month: each output row depends only on source rows with the same date.
MONTH_REFRESH_SOURCES = {
    models.SECTOR_VOLUMES.name: (models.ENRICHED_PRICES,),
    models.MACRO_OVERLAY.name: (models.ENRICHED_PRICES, MACROS),
}


class ModelRefresh:
    """A single refresh run over a warehouse's materialized models. Models can be refreshed concurrently."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._catching_up = Lock()
        self._comparing = Lock()
        self._affected: dict[tuple, DataFrame] = {}

    def renew(
        self, model: Model, resolver: RelationResolver, rebuild: bool = False
    ) -> None:
        """Refresh a materialized model so that it matches its plan over the inputs provided by `resolver`.

        The table is fully overwritten if `rebuild` is set, its bookmark is unusable, or another job has written to it.
        """
        table = self._warehouse.table(model.table)
        bookmark = Bookmark(self._warehouse, model.name)
        changes = [
            bookmark.change_of(spec)
            for spec in (SYMBOL_REFRESH_SOURCES | MONTH_REFRESH_SOURCES)[model.name]
        ]
        if (
            rebuild
            or bookmark.change_of(model.table).happened
            or not all(change.is_traceable() for change in changes)
        ):
            table.overwrite(
                model.rows(resolver, datetime.now(UTC)),
                gather=needs_repartition(_get_changed_partitions(table, changes)),
            )
        elif any(change.happened for change in changes):
            (
                self._renew_symbols
                if model.name in SYMBOL_REFRESH_SOURCES
                else _refresh_months
            )(table, changes)
        source_folders = {change.table.spec.name: change.now for change in changes}
        bookmark.move({**source_folders, model.name: table.version().folders})

    def _renew_symbols(self, table: Table, changes: Sequence[TableChange]) -> None:
        affected_symbols = union_all(
            self._affected_by(change) for change in changes if change.happened
        )
        start_dates = broadcast_if_small(
            affected_symbols.groupBy("symbol").agg(F.min("since").alias("since"))
        )
        min_date = start_dates.agg(F.min("since")).first()[0]
        if min_date is None:
            return

        def read_affected_rows(source: Table) -> DataFrame:
            if source.spec is STOCK_PRICES:
                return read_bars_since(self._warehouse, self._progress(), start_dates)
            return source.read(source.folders_since(min_date)).join(
                start_dates, "symbol", "left_semi"
            )

        def join_stale_ranges(df: DataFrame, how: str) -> DataFrame:
            is_stale = F.expr(
                f"symbol = stale_symbol AND {table.spec.date_column} >= since"
            )
            return df.join(
                start_dates.withColumnRenamed("symbol", "stale_symbol"), is_stale, how
            )

        new_rows = build_model_plans(
            {
                change.table.spec.name: read_affected_rows(change.table)
                for change in changes
            }
        )(table.spec.name)
        old_rows = join_stale_ranges(
            table.read(table.folders_since(min_date)), "left_semi"
        )
        should_repartition = needs_repartition(
            [
                period
                for period in _get_changed_partitions(table, changes)
                if period >= min_date.isoformat()
            ]
        )
        _replace(
            table,
            old_rows,
            join_stale_ranges(new_rows, "left_semi"),
            others=lambda df: join_stale_ranges(df, "left_anti"),
            gather=should_repartition,
        )

    def _affected_by(self, change: TableChange) -> DataFrame:
        """Return the result of `_first_affected_days`, cached across models that share the same source change."""
        cache_key = (
            change.table.spec.name,
            frozenset(change.removed),
            frozenset(change.added),
        )
        with self._comparing:
            if cache_key not in self._affected:
                self._affected[cache_key] = materialize(
                    self._first_affected_days(change)
                )
            return self._affected[cache_key]

    def _first_affected_days(self, change: TableChange) -> DataFrame:
        """Return each `symbol` affected by the change, with the first date its rows may differ as `since`."""
        if change.table.spec in (DIM_METADATA, FUNDAMENTALS):
            return change.symbols().selectExpr("symbol", f"{MIN_DATE_LITERAL} AS since")
        start_dates = change.first_days()
        if change.table.spec is NEWS_SENTIMENT:
            return start_dates
        # Start one bar earlier, because that bar's next-day return depends on the changed bar.
        previous_date_sql = "array_max(filter(closes.date, day -> day < since))"
        return start_dates.join(self._progress(), "symbol", "left").selectExpr(
            "symbol", f"coalesce({previous_date_sql}, since) AS since"
        )

    def _progress(self) -> DataFrame:
        with self._catching_up:
            return price_progress(self._warehouse)


def _get_changed_partitions(table: Table, changes: Sequence[TableChange]) -> set[str]:
    """Return all partition periods of the sources that have the same partition granularity as the model."""
    return set().union(
        *(
            change.table.periods()
            for change in changes
            if change.table.spec.period == table.spec.period
        )
    )


def _refresh_months(table: Table, changes: Sequence[TableChange]) -> None:
    price_change, *macro_changes = changes
    months = {folder.period for folder in price_change.added + price_change.removed}
    for change in macro_changes:
        if change.happened:
            months |= price_change.table.periods_of(
                change.rows().where(F.col("series_id").isin(*INDICATORS))
            )
    if not months:
        return
    is_stale = price_change.table.period().cast("string").isin(months)

    def read_affected_rows(source: Table) -> DataFrame:
        periods = (
            months
            if source.spec.period == "month"
            else {f"{month[:-6]}-01-01" for month in months}
        )
        return source.read(
            filter_folders_by_period(source.version().folders, periods)
        ).where(is_stale)

    new_rows = build_model_plans(
        {change.table.spec.name: read_affected_rows(change.table) for change in changes}
    )(table.spec.name)
    _replace(
        table,
        read_affected_rows(table),
        new_rows,
        others=lambda df: df.where(~is_stale),
    )


def _replace(
    table: Table,
    old_rows: DataFrame,
    new_rows: DataFrame,
    others: Callable[[DataFrame], DataFrame],
    gather: bool = False,
) -> None:
    """Replace `old_rows` with `new_rows`. `others` filters existing rows down to those not in `old_rows`.

    `new_rows` is computed once and staged directly into new folders. Only partitions that differ are published, after
    their remaining existing rows are copied in. Those rows are already co-located, so they need no shuffle.
    """
    version = table.version()
    write_id = uuid.uuid4().hex
    new_rows = table.read(table.stage(new_rows, gather=gather, write=write_id))
    diff_inputs = (
        df.withColumn("period", table.period().cast("string"))
        for df in (old_rows, new_rows)
    )
    periods = {
        period for (period,) in find_differing_groups(*diff_inputs, "period").collect()
    }
    if periods:
        old_folders = filter_folders_by_period(version.folders, periods)
        new_folders = filter_folders_by_period(
            table.stage(others(table.read(old_folders)), gather=False, write=write_id),
            periods,
        )
        table.publish(
            version,
            [folder for folder in version.folders if folder not in old_folders]
            + new_folders,
        )
