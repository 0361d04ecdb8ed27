"""Load the company dimension from company files and map its tickers to SEC Central Index Keys (CIKs)."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.jobs.intake import fail_if_any, load_screened
from tickerloom.session import run_concurrently
from tickerloom.sources.landing import (
    QUOTES,
    get_latest_records,
    get_latest_files,
    read_feed,
)
from tickerloom.sources.quotes import (
    IS_COMPANY_FILE,
    extract_companies,
    screen_quote_files,
)
from tickerloom.sources.registry import read_registry
from tickerloom.warehouse.merge import MergeResult, MergeMode
from tickerloom.warehouse.schema import DIM_METADATA, TableSpec
from tickerloom.warehouse.store import Warehouse

CIK_DIGITS = 10
CIK_MAPPING = TableSpec(
    "filer_numbers",
    dict(symbol="string", cik="string", found="boolean"),
    key=("symbol",),
)
UNRESOLVED_SYMBOLS = TableSpec(
    "unresolved_symbols", dict(symbol="string"), key=("symbol",)
)


def load_companies(
    warehouse: Warehouse,
    landing: str,
    symbols: Collection[str] | None = None,
    mode: MergeMode = MergeMode.INCOMING_WINS,
    strict: bool = False,
) -> MergeResult:
    """Merge each symbol's latest company file, keeping the latest record if several describe the same company."""
    files = get_latest_files(
        read_feed(warehouse.spark, landing, QUOTES, symbols).where(IS_COMPANY_FILE),
        "symbol",
    )

    def extract_latest_companies(screened_files: DataFrame) -> DataFrame:
        return get_latest_records(extract_companies(screened_files), "symbol")

    return load_screened(
        warehouse,
        QUOTES,
        screen_quote_files(files),
        extract_latest_companies,
        DIM_METADATA,
        mode,
        strict,
    )


def filer_numbers(companies: DataFrame, registry: DataFrame) -> DataFrame:
    """Look up each symbol's zero-padded `cik`, using the first case-insensitive match in the registry."""
    cik_by_ticker = (
        registry.where("ticker IS NOT NULL AND cik_str >= 0")
        .groupBy(F.upper("ticker").alias("ticker"))
        .agg(F.min_by("cik_str", "entry_no").cast("string").alias("digits"))
    )
    return companies.join(
        cik_by_ticker, F.expr("upper(symbol) = ticker"), "left"
    ).selectExpr(
        "symbol",
        f"lpad(digits, greatest(length(digits), {CIK_DIGITS}), '0') AS cik",
        "digits IS NOT NULL AS found",
    )


def resolve_filers(
    warehouse: Warehouse, landing: str, strict: bool = False
) -> DataFrame:
    """Write the symbol-to-CIK mapping. Unmatched symbols are logged to a table, or fail the run in strict mode."""
    mapping_df = filer_numbers(
        warehouse.read(DIM_METADATA), read_registry(warehouse.spark, landing)
    )
    unmatched_df = mapping_df.where("NOT found").select("symbol")
    if strict:
        fail_if_any(unmatched_df, "Some symbols have no filer number")
    saved_mapping_df, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.table(CIK_MAPPING).overwrite(mapping_df),
        lambda: warehouse.table(UNRESOLVED_SYMBOLS).overwrite(unmatched_df),
    )
    return saved_mapping_df


def company_dimension_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the company dimension and return it with the merge `action` for each row."""
    return load_companies(
        Warehouse.scratch(spark, data_dir, DIM_METADATA), data_dir
    ).with_action()


def cik_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's ten-digit CIK, which is required to request its SEC filings."""
    return resolve_filers(Warehouse.scratch(spark, data_dir, DIM_METADATA), data_dir)
