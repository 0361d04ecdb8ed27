"""Load financial facts from company filings."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from tickerloom.jobs.intake import load_screened
from tickerloom.sources.filings import (
    extract_facts,
    deduplicate_facts,
    screen_filing_files,
)
from tickerloom.sources.landing import FILINGS, get_latest_files, read_feed
from tickerloom.warehouse.merge import MergeResult, MergeMode
from tickerloom.warehouse.schema import FUNDAMENTALS
from tickerloom.warehouse.store import Warehouse


def load_filings(
    warehouse: Warehouse,
    landing: str,
    symbols: Collection[str] | None = None,
    mode: MergeMode = MergeMode.INCOMING_WINS,
    strict: bool = False,
) -> MergeResult:
    """Merge the most recently filed value for each period and metric.

    Each file is a full snapshot of a company's facts, so only the latest file per symbol is needed.
    """
    files = get_latest_files(
        read_feed(warehouse.spark, landing, FILINGS, symbols), "symbol"
    )

    def extract_latest_facts(screened_files: DataFrame) -> DataFrame:
        return deduplicate_facts(extract_facts(screened_files))

    return load_screened(
        warehouse,
        FILINGS,
        screen_filing_files(files),
        extract_latest_facts,
        FUNDAMENTALS,
        mode,
        strict,
    )


def filings_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fundamentals table and return it with the merge `action` for each row."""
    return load_filings(
        Warehouse.scratch(spark, data_dir, FUNDAMENTALS), data_dir
    ).with_action()
