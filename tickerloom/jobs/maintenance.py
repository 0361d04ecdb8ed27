"""Post-load maintenance: compact tables and refresh their statistics, processing only changed partitions."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.jobs.bulk import extend_calendar
from tickerloom.operators.rows import union_all
from tickerloom.session import run_concurrently
from tickerloom.warehouse.schema import DIM_DATE, DIM_METADATA, STOCK_PRICES, TableSpec
from tickerloom.warehouse.store import Warehouse
from tickerloom.warehouse.table import Table

PRICE_STAR_SCHEMA = (STOCK_PRICES, DIM_DATE, DIM_METADATA)

_COUNT_COLUMNS = dict(
    table_name="string", column_name="string", row_count="bigint", null_count="bigint"
)
COLUMN_STATISTICS = TableSpec(
    "column_statistics",
    dict(**_COUNT_COLUMNS, distinct_count="bigint"),
    key=("table_name", "column_name"),
)
# Per-folder counts with an HLL sketch of the distinct values. Folders are immutable, so each is profiled only once.
FOLDER_STATISTICS = TableSpec(
    "folder_statistics",
    dict(**_COUNT_COLUMNS, folder="string", sketch="binary"),
    key=("table_name", "column_name", "folder"),
)


def maintain(
    warehouse: Warehouse, specs: Sequence[TableSpec] = PRICE_STAR_SCHEMA
) -> DataFrame:
    """Compact and sort the tables without changing their data, then write and return their column statistics.

    Row and null counts are exact; distinct counts are approximate, to within a few percent.
    """
    tables = [warehouse.table(spec) for spec in specs]
    run_concurrently(warehouse.spark, *[table.compact for table in tables])
    # Add a placeholder row per column so that empty tables still appear in the result.
    values_sql = ", ".join(
        f"('{spec.name}', '{name}')" for spec in specs for name in spec.columns
    )
    placeholder_df = warehouse.spark.sql(
        f"VALUES {values_sql} AS listed(table_name, column_name)"
    )
    column_stats = (
        _refresh_folder_statistics(warehouse.table(FOLDER_STATISTICS), tables)
        .unionByName(placeholder_df, allowMissingColumns=True)
        .groupBy("table_name", "column_name")
        .agg(
            F.expr("coalesce(sum(row_count), 0) AS row_count"),
            F.expr("coalesce(sum(null_count), 0) AS null_count"),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS distinct_count"),
        )
    )
    return warehouse.table(COLUMN_STATISTICS).overwrite(column_stats)


def _refresh_folder_statistics(
    stats_table: Table, tables: Sequence[Table]
) -> DataFrame:
    """Drop statistics for folders that `tables` no longer reference and compute statistics for new folders."""
    current_paths = [
        folder.path for table in tables for folder in table.version().folders
    ]
    is_target_table = F.col("table_name").isin([table.spec.name for table in tables])
    valid_stats = stats_table.read().where(
        ~is_target_table | F.col("folder").isin(current_paths)
    )
    profiled_paths = {
        folder for (folder,) in valid_stats.select("folder").distinct().collect()
    }
    return stats_table.overwrite(
        union_all(
            [
                valid_stats,
                *(
                    _compute_folder_statistics(table, profiled_paths)
                    for table in tables
                ),
            ]
        )
    )


def _compute_folder_statistics(table: Table, skip_paths: Collection[str]) -> DataFrame:
    """Compute per-folder statistics for all columns in one scan. Assumes a compacted table (one folder per period)."""
    folders = [
        folder for folder in table.version().folders if folder.path not in skip_paths
    ]
    period_to_folder_sql = (
        ", ".join(f"'{folder.period}', '{folder.path}'" for folder in folders)
        or "'', ''"
    )
    column_stats_sql = ", ".join(
        f"""struct(
            '{name}' AS column_name,
            count(*) AS row_count,
            count(*) - count({name}) AS null_count,
            hll_sketch_agg(IF({name} IS NULL, NULL, xxhash64({name}))) AS sketch)"""
        for name in table.spec.columns
    )
    return (
        table.read(folders)
        .groupBy(table.period().alias("period"))
        .agg(F.expr(f"array({column_stats_sql}) AS per_column"))
        .selectExpr(
            f"'{table.spec.name}' AS table_name",
            f"map({period_to_folder_sql})[string(period)] AS folder",
            "inline(per_column)",
        )
    )


def warehouse_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the price table and its two dimensions and return their column statistics."""
    warehouse = Warehouse.scratch(spark, data_dir, STOCK_PRICES, DIM_METADATA)
    extend_calendar(warehouse, warehouse.read(STOCK_PRICES))
    return maintain(warehouse)
