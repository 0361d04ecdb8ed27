"""Bulk load already typed data from staged price records and JSON Lines files."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.functions.dates import build_date_dimension
from tickerloom.jobs.intake import fail_if_any
from tickerloom.jobs.progress import get_high_water_marks
from tickerloom.operators.returns import filter_after_high_water_marks, high_water_marks
from tickerloom.session import materialize
from tickerloom.sources.json_lines import (
    truncate_strings,
    failing_if,
    read_json_lines,
    stage_json_lines,
)
from tickerloom.sources.staged import get_earliest_staged_lines, get_latest_staged_lines
from tickerloom.sources.tables import SCHEMAS, read_table, read_tables
from tickerloom.warehouse.merge import (
    MergeResult,
    MergeMode,
    append,
    insert_new_rows,
    merge,
)
from tickerloom.warehouse.schema import (
    DIM_DATE,
    NEWS_SENTIMENT,
    STOCK_PRICES,
    TableSpec,
)
from tickerloom.warehouse.store import Warehouse

# The news table with an audit column that flags rows truncated during a bulk load.
AUDITED_NEWS = replace(
    NEWS_SENTIMENT, columns={**NEWS_SENTIMENT.columns, "was_cut": "boolean"}
)


def load_staged_prices(
    warehouse: Warehouse,
    lines: DataFrame,
    mode: MergeMode = MergeMode.INCOMING_WINS,
    skip_late: bool = False,
) -> MergeResult:
    """Deduplicate staged records and merge them into the price table.

    Keeps the latest record per bar in `INCOMING_WINS` mode and the earliest otherwise, so loading in batches gives
    the same result as a single load. `skip_late` drops records dated on or before their symbol's high-water mark.
    """
    table = warehouse.table(STOCK_PRICES)
    bars = (
        get_latest_staged_lines(lines)
        if mode == MergeMode.INCOMING_WINS
        else get_earliest_staged_lines(lines)
    )
    bars = bars.select(*STOCK_PRICES.columns)
    if skip_late:
        version = table.version()
        return append(
            table,
            filter_after_high_water_marks(bars, get_high_water_marks(warehouse)),
            version,
        )
    return merge(table, bars, mode)


def read_staged_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read staged price records from JSON Lines files."""
    return read_json_lines(
        spark,
        path,
        SCHEMAS["staging_stock_prices"],
        ["line_id", "staged_at", "symbol", "date"],
    )


def bulk_load(
    warehouse: Warehouse,
    spec: TableSpec,
    path: str,
    mode: MergeMode = MergeMode.INCOMING_WINS,
) -> MergeResult:
    """Merge JSON Lines files into any table, truncating strings to its column widths.

    A single malformed record, missing required value or out-of-range number fails the load and leaves the table
    unchanged. So do conflicting records for a unique key.
    """
    df = read_json_lines(
        warehouse.spark, path, spec.schema, (*spec.key, *spec.required)
    )
    df = truncate_strings(
        failing_if(df, spec.out_of_range, "A line has a number out of range"),
        spec.widths,
    )
    if not spec.repeats_keys:
        df = materialize(df.distinct())
        fail_if_any(
            df.groupBy(*spec.key).count().where("count > 1"),
            "Some keys have conflicting lines",
        )
    return merge(warehouse.table(spec), df, mode)


def extend_calendar(warehouse: Warehouse, df: DataFrame) -> None:
    """Insert the dates in `df` that are missing from the date dimension."""
    insert_new_rows(warehouse.table(DIM_DATE), build_date_dimension(df))


def summarise_high_water_marks(prices: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each symbol's high-water mark, lag behind the table's latest date, and new and skipped staged days."""
    high_water_df = high_water_marks(prices)
    return (
        high_water_df.join(lines.select("symbol", "date").distinct(), "symbol", "full")
        .groupBy("symbol", "mark")
        .agg(
            F.count("date").alias("days"),
            F.expr("count_if(date <= mark) AS skipped_days"),
        )
        .select(
            "symbol",
            F.col("mark").alias("max_loaded_date"),
            F.datediff(prices.agg(F.max("date")).scalar(), "mark").alias("days_behind"),
            F.expr("days - skipped_days AS new_days"),
            "skipped_days",
        )
    )


def staged_price_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged prices via JSON Lines files and return the price table."""
    warehouse = Warehouse.scratch(spark, data_dir, STOCK_PRICES)
    staging_dir = stage_json_lines(read_table(spark, data_dir, "staging_stock_prices"))
    return load_staged_prices(
        warehouse, read_staged_lines(spark, staging_dir), MergeMode.INCOMING_WINS
    ).with_action()


def staged_price_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the staged bars that do not exist yet and return the price table."""
    warehouse = Warehouse.scratch(spark, data_dir, STOCK_PRICES)
    staged_df = read_table(spark, data_dir, "staging_stock_prices")
    return load_staged_prices(warehouse, staged_df, MergeMode.STORED_WINS).with_is_new()


def news_bulk_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk load a new news table via JSON Lines files and return it, with `was_cut` flagging truncated rows."""
    staging_dir = stage_json_lines(read_table(spark, data_dir, "news_sentiment"))
    return bulk_load(Warehouse.scratch(spark), AUDITED_NEWS, staging_dir).table.read()


def calendar_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension from the existing bars and extend it with the staged dates."""
    warehouse = Warehouse.scratch(spark)
    for bars in read_tables(spark, data_dir, "stock_prices", "staging_stock_prices"):
        extend_calendar(warehouse, bars)
    return warehouse.read(DIM_DATE)


def load_high_water(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each symbol's staleness and how many staged days an incremental load would insert and skip."""
    return summarise_high_water_marks(
        *read_tables(spark, data_dir, "stock_prices", "staging_stock_prices")
    )
