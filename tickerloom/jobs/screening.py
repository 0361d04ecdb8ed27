"""Jobs that validate and flatten the full archive of quote files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerloom.functions.dates import calendar_attributes
from tickerloom.jobs.intake import fail_if_any, quarantine
from tickerloom.session import run_concurrently, materialize
from tickerloom.sources.documents import ACCEPTED
from tickerloom.sources.landing import QUOTES, read_whole_feed
from tickerloom.sources.quotes import IS_PRICE_FILE, extract_bars, screen_quote_files
from tickerloom.warehouse.schema import TableSpec
from tickerloom.warehouse.store import Warehouse

ACCEPTED_QUOTE_FILES = TableSpec(
    "accepted_quote_files",
    dict(
        file_id="bigint",
        symbol="string",
        path="string",
        fetched_at="timestamp_ntz",
        kind="string",
        status="string",
    ),
    key=("file_id",),
)


def screen_landing(warehouse: Warehouse, landing: str) -> DataFrame:
    """Validate every quote file, record it as accepted or quarantined, and return its kind and status."""
    files = read_whole_feed(warehouse.spark, landing, QUOTES)
    validated_files = materialize(screen_quote_files(files).drop("entries", "company"))
    run_concurrently(
        warehouse.spark,
        lambda: quarantine(warehouse, QUOTES, validated_files),
        lambda: warehouse.table(ACCEPTED_QUOTE_FILES).overwrite(
            validated_files.where(ACCEPTED).hint("rebalance", "file_id")
        ),
    )
    return validated_files.select("file_id", "symbol", "kind", "status")


def flatten_price_files(files: DataFrame, strict: bool = False) -> DataFrame:
    """Flatten price files into bars with calendar attributes. Skip malformed files, or raise if `strict` is set."""
    validated_files = screen_quote_files(files.where(IS_PRICE_FILE))
    if strict:
        validated_files = materialize(validated_files)
        fail_if_any(
            validated_files.where("status = 'malformed'").select("path"),
            "Some price files are malformed",
        )
    return (
        extract_bars(validated_files)
        .drop("fetched_at")
        .select("*", *calendar_attributes())
    )


def payload_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the kind and validation status of every downloaded price and company file."""
    return screen_landing(Warehouse.scratch(spark), data_dir)


def price_bars_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all archived price files as typed bars, without deduplicating dates across files."""
    return flatten_price_files(read_whole_feed(spark, data_dir, QUOTES))
