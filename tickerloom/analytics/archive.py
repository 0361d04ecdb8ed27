"""Analyse the landing archive for revisions, restatements and prior versions that the warehouse does not retain."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.operators.history import (
    changes,
    select_change_candidates,
    build_scd2_versions,
)
from tickerloom.operators.rows import spread, union_all
from tickerloom.sources.documents import explode_entries
from tickerloom.sources.filings import extract_latest_valid_facts
from tickerloom.sources.landing import (
    FILINGS,
    IS_SNAPSHOT,
    MACRO,
    NEWS,
    QUOTES,
    get_latest_valid_files,
    read_feed,
    read_whole_feed,
)
from tickerloom.sources.macro import observations_of, screen_macro_files
from tickerloom.sources.quotes import (
    IS_COMPANY_FILE,
    IS_PRICE_FILE,
    extract_bars,
    extract_companies,
    screen_quote_files,
)
from tickerloom.sources.tables import read_table
from tickerloom.warehouse.schema import BAR_VALUES, TableSpec
from tickerloom.warehouse.store import Warehouse

SNAPSHOT_FEEDS = {"prices": QUOTES, "filings": FILINGS, "macro": MACRO, "news": NEWS}

# Rounding tolerance: half a unit in the last quoted decimal place.
PRICE_TOLERANCE = 0.00005

_VALIDITY_COLUMNS = dict(valid_from="timestamp_ntz", valid_to="timestamp_ntz")
MACRO_VINTAGES = TableSpec(
    "macro_vintages",
    dict(
        series_id="string",
        date="date",
        version="int",
        value="double",
        **_VALIDITY_COLUMNS,
    ),
    key=("series_id", "date", "version"),
)
COMPANY_HISTORY = TableSpec(
    "company_history",
    dict(
        symbol="string",
        version="int",
        company_name="string",
        sector="string",
        **_VALIDITY_COLUMNS,
    ),
    key=("symbol", "version"),
)


def summarise_snapshots(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return the latest dated snapshot and snapshot count per feed and `subject`, without reading file bodies."""
    columns = [
        "subject",
        f"IF({IS_SNAPSHOT}, path, NULL) AS path",
        "fetched_at",
        "file_id",
    ]
    return (
        union_all(
            files.selectExpr(f"'{feed}' AS feed", *columns)
            for feed, files in feeds.items()
        )
        .groupBy("feed", "subject")
        .agg(
            F.expr(
                "max(IF(path IS NULL, NULL, struct(path, fetched_at, file_id))) AS latest"
            ),
            F.count_distinct("path").alias("snapshot_count"),
        )
        .select("feed", "subject", "latest.path", "latest.file_id", "snapshot_count")
    )


def reconcile_prices(files: DataFrame, prices: DataFrame) -> DataFrame:
    """Return mismatches between the warehouse and each symbol's latest valid price file in their shared date range.

    `status` is "missing_in_warehouse", "missing_in_file" or "differs". A null in the stored bar counts as "differs".
    Uses a union and groupBy instead of a join, so one shuffle by symbol both matches rows and yields the date ranges.
    """
    bar_struct = f"struct({', '.join(BAR_VALUES)})"
    latest_files = get_latest_valid_files(
        files.where(IS_PRICE_FILE), "symbol", screen_quote_files, "status = 'ok'"
    )
    file_bars = extract_bars(latest_files).selectExpr(
        "symbol", "date", f"{bar_struct} AS offered"
    )
    stored_bars = prices.selectExpr("symbol", "date", f"{bar_struct} AS stored")

    def build_range_predicate(side: str) -> str:
        window_sql = f"(IF({side} IS NULL, NULL, date)) OVER (PARTITION BY symbol)"
        return f"date BETWEEN min{window_sql} AND max{window_sql}"

    prices_match = " AND ".join(
        f"abs(stored.{name} - offered.{name}) <= {PRICE_TOLERANCE}"
        for name in BAR_VALUES
        if name != "volume"
    )
    status_expr = f"""
        CASE WHEN stored IS NULL THEN 'missing_in_warehouse'
             WHEN offered IS NULL THEN 'missing_in_file'
             WHEN {prices_match} AND stored.volume = offered.volume THEN 'agrees'
             ELSE 'differs'
        END"""
    return (
        stored_bars.unionByName(file_bars, allowMissingColumns=True)
        .repartition("symbol")
        .groupBy("symbol", "date")
        .agg(
            *[
                F.first(side, ignorenulls=True).alias(side)
                for side in ("stored", "offered")
            ]
        )
        .selectExpr(
            "*",
            f"{status_expr} AS status",
            f"{build_range_predicate('stored')} AND {build_range_predicate('offered')} AS covered",
        )
        .where("covered AND status != 'agrees'")
        .selectExpr(
            "symbol",
            "date",
            "status",
            "stored.close_price AS stored_close",
            "stored.volume AS stored_volume",
            "offered.close_price AS file_close",
            "offered.volume AS file_volume",
        )
    )


def find_revised_bars(files: DataFrame) -> DataFrame:
    """Return bars whose close or volume changed since the previous file containing the same symbol and date."""
    candidate_files = spread(
        select_change_candidates(files.where(IS_PRICE_FILE), "symbol"), "file_id"
    )
    bars = explode_entries(screen_quote_files(candidate_files), "symbol", "piece")
    return (
        changes(
            bars, ["symbol", "date"], ["close_price", "volume"], piece_column="piece"
        )
        .where("previous IS NOT NULL")
        .selectExpr(
            "symbol",
            "date",
            "file_id",
            "previous.file_id AS previous_file_id",
            "previous.close_price AS old_close",
            "close_price AS new_close",
            "previous.volume AS old_volume",
            "volume AS new_volume",
        )
    )


def find_restatements(files: DataFrame) -> DataFrame:
    """Return facts in each symbol's latest valid file whose first and last filed values differ.

    The grouping key includes the period start, so quarterly and year-to-date values never restate each other.
    If several values were filed on the same day, the maximum is used.
    """
    fact_key = ["symbol", "concept", "unit", "period_start", "period_end_date"]
    return (
        extract_latest_valid_facts(files)
        .where("filed_date IS NOT NULL")
        .groupBy(*fact_key, "filed_date")
        .agg(F.max("value").alias("value"))
        .groupBy(*fact_key)
        .agg(
            F.min("filed_date").alias("first_filed"),
            F.min_by("value", "filed_date").alias("first_value"),
            F.max("filed_date").alias("last_filed"),
            F.max_by("value", "filed_date").alias("last_value"),
            F.count("*").alias("filing_days"),
        )
        .where("first_value != last_value")
    )


def record_macro_vintages(warehouse: Warehouse, landing: str) -> DataFrame:
    """Rebuild and return the SCD Type 2 table of published values for each macro observation."""
    observations = observations_of(
        screen_macro_files(read_whole_feed(warehouse.spark, landing, MACRO))
    )
    return warehouse.table(MACRO_VINTAGES).overwrite(
        build_scd2_versions(observations, ["series_id", "date"], ["value"])
    )


def record_company_history(warehouse: Warehouse, landing: str) -> DataFrame:
    """Rebuild and return the SCD Type 2 table of company names and sectors."""
    companies = extract_companies(
        screen_quote_files(
            read_feed(warehouse.spark, landing, QUOTES).where(IS_COMPANY_FILE)
        )
    )
    return warehouse.table(COMPANY_HISTORY).overwrite(
        build_scd2_versions(companies, ["symbol"], ["company_name", "sector"])
    )


def latest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest dated snapshot of every symbol or series in each feed."""
    return summarise_snapshots(
        {
            name: read_feed(spark, data_dir, feed).withColumnRenamed(
                feed.subject, "subject"
            )
            for name, feed in SNAPSHOT_FEEDS.items()
        }
    )


def price_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bars that differ between the warehouse and the provider's latest file, or are missing from either."""
    return reconcile_prices(
        read_feed(spark, data_dir, QUOTES), read_table(spark, data_dir, "stock_prices")
    )


def price_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the provider's close and volume revisions between successive snapshots."""
    return find_revised_bars(read_feed(spark, data_dir, QUOTES))


def filing_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return facts restated by a later filing. The warehouse load retains only their latest values."""
    return find_restatements(read_feed(spark, data_dir, FILINGS))


def macro_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revision history of every macro observation."""
    return record_macro_vintages(Warehouse.scratch(spark), data_dir)


def company_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's name and sector history, which the dimension table does not retain."""
    return record_company_history(Warehouse.scratch(spark), data_dir)
