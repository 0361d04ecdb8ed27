"""Warehouse setup and initial load of historical data."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickerloom.functions.dates import date_span
from tickerloom.jobs.bulk import extend_calendar
from tickerloom.operators.rows import union_all
from tickerloom.session import run_concurrently
from tickerloom.sources.tables import read_table
from tickerloom.warehouse.merge import insert_new_rows
from tickerloom.warehouse.schema import (
    CORE_TABLES,
    HISTORY_TABLES,
    STOCK_PRICES,
    TableSpec,
)
from tickerloom.warehouse.store import Warehouse
from tickerloom.warehouse.table import needs_repartition


def set_up(warehouse: Warehouse, history_dir: str | None = None) -> None:
    """Create any missing core tables, insert missing historical rows and register the tables in the catalog."""
    spark = warehouse.spark
    warehouse.create(*CORE_TABLES)
    if history_dir:
        run_concurrently(
            spark,
            lambda: extend_calendar(
                warehouse, read_table(spark, history_dir, STOCK_PRICES.name)
            ),
            *[
                partial(_import_history, warehouse, spec, history_dir)
                for spec in HISTORY_TABLES
            ],
        )
    warehouse.register()


def _import_history(warehouse: Warehouse, spec: TableSpec, history_dir: str) -> None:
    table = warehouse.table(spec)
    history = read_table(warehouse.spark, history_dir, spec.name)
    if table.version().folders:
        insert_new_rows(table, history)
    elif spec.sort[:1] == ("symbol",) and not needs_repartition(
        table.periods_of(history)
    ):
        # The sort order within these files already supports reads by symbol, so skip the range-partitioning shuffle.
        table.overwrite(history, gather=False)
    else:
        table.overwrite(history, compact=True)


def describe_tables(warehouse: Warehouse) -> DataFrame:
    """Return the column count, row count, distinct key count and date range of each core table."""
    return union_all(
        warehouse.read(spec).selectExpr(
            f"'{spec.name}' AS table_name",
            f"{len(spec.columns)} AS column_count",
            "count(*) AS row_count",
            f"count(DISTINCT {', '.join(spec.key)}) AS key_count",
            *date_span(spec.date_column),
        )
        for spec in CORE_TABLES
    )


def warehouse_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set up a new warehouse with the history in `data_dir`, and describe its six tables."""
    warehouse = Warehouse.scratch(spark)
    set_up(warehouse, data_dir)
    return describe_tables(warehouse)
