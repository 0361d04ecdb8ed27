"""Batch and streaming readers for the input tables, using explicit schemas.

A data directory stores each table as a file or directory `NAME.parquet`. A warehouse location can be used as well.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tickerloom.warehouse.files import HadoopFiles
from tickerloom.warehouse.schema import BAR_VALUES, HISTORY_TABLES, to_ddl
from tickerloom.warehouse.table import Table

WAREHOUSE_TABLES = {spec.name: spec for spec in HISTORY_TABLES}
STAGED_LINE_COLUMNS = dict(
    line_id="bigint",
    staged_at="timestamp_ntz",
    symbol="string",
    date="date",
    **BAR_VALUES,
)


def _landing_schema(subject: str) -> str:
    return f"file_id bigint, {subject} string, path string, fetched_at timestamp_ntz, body string"


SCHEMAS = {
    **{spec.name: spec.schema for spec in HISTORY_TABLES},
    "quote_files": _landing_schema("symbol"),
    "filing_files": _landing_schema("symbol"),
    "macro_files": _landing_schema("series_id"),
    "news_files": _landing_schema("symbol"),
    "staging_stock_prices": to_ddl(STAGED_LINE_COLUMNS),
    "ticker_registry": "entry_no bigint, ticker string, cik_str bigint, title string",
    "sentiment_lexicon": "token string, weight double",
    "sentiment_modifiers": "token string, kind string",
}


def table_paths(spark: SparkSession, data_dir: str, name: str) -> list[str]:
    """Return the Parquet file or directory paths for the current version of a table."""
    if name in WAREHOUSE_TABLES:
        table = Table(spark, f"{data_dir}/{name}", WAREHOUSE_TABLES[name])
        if table.exists():
            return [table.path_of(folder) for folder in table.version().folders]
    return [f"{data_dir}/{name}.parquet"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the current version of an input table."""
    return spark.read.schema(SCHEMAS[name]).parquet(*table_paths(spark, data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named input tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_history(
    spark: SparkSession, data_dir: str, names: Iterable[str] = WAREHOUSE_TABLES
) -> dict[str, DataFrame]:
    """Read tables into a dict keyed by name. Defaults to the five history tables that the models are built from."""
    return {name: read_table(spark, data_dir, name) for name in names}


def file_stream(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader that picks up every new file, regardless of age.

    By default, Spark silently skips files that are more than a week older than the newest file it has seen.
    """
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream of its existing and newly added Parquet files."""
    if not HadoopFiles(spark).exists(f"{data_dir}/{name}.parquet"):
        raise FileNotFoundError(f"{data_dir}/{name}.parquet")
    # The file source rejects a path to a single file, but accepts a glob that matches one.
    return (
        file_stream(spark, files_per_batch)
        .schema(SCHEMAS[name])
        .parquet(f"{data_dir}/{{{name}}}.parquet")
    )
