"""Readers for the landing zone, which holds downloaded files before ingestion.

Each feed is either an archive table `FEED.parquet`, with one row per version of a downloaded file, or a directory
`FEED` of raw JSON files. Both are read as `file_id`, the subject column (`symbol` or `series_id`), `path`,
`fetched_at` and `body`.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.operators.joins import broadcast_if_small, with_join_hint
from tickerloom.operators.rows import first_row_per_key, spread
from tickerloom.session import materialize
from tickerloom.sources.tables import file_stream, read_table, stream_table
from tickerloom.warehouse.files import HadoopFiles


class Feed(NamedTuple):
    """A provider feed: its landing table and the column that identifies the requested symbol or series."""

    table: str
    subject: str


QUOTES = Feed("quote_files", "symbol")
FILINGS = Feed("filing_files", "symbol")
MACRO = Feed("macro_files", "series_id")
NEWS = Feed("news_files", "symbol")

# File names: SUBJECT_YYYY-MM-DD.json, SUBJECT_fundamentals_YYYY-MM-DD.json and SUBJECT_metadata.json.
IS_SNAPSHOT = r"path RLIKE r'_[0-9]{4}-[0-9]{2}-[0-9]{2}\.json\z'"
SUBJECT_PATH_PATTERN = r"([^/]+?)(_fundamentals)?(_[^_/]*)?\z"

RAW_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_feed(
    spark: SparkSession,
    landing_dir: str,
    feed: Feed,
    subjects: Collection[str] | None = None,
) -> DataFrame:
    """Read a feed's files, optionally filtered to the given symbols or series."""
    if _has_raw_files(spark, landing_dir, feed):
        raw_files = spark.read.load(
            f"{landing_dir}/{feed.table}",
            "binaryFile",
            RAW_FILE_SCHEMA,
            recursiveFileLookup=True,
        )
        files = _to_landing_schema(raw_files, feed)
    else:
        files = read_table(spark, landing_dir, feed.table)
    return (
        files if subjects is None else files.where(F.col(feed.subject).isin(*subjects))
    )


def read_whole_feed(spark: SparkSession, landing_dir: str, feed: Feed) -> DataFrame:
    """Read all of a feed's files, distributed across cores for parallel parsing."""
    return spread(read_feed(spark, landing_dir, feed), "file_id")


def stream_feed(
    spark: SparkSession,
    landing_dir: str,
    feed: Feed,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a feed's files as a stream. Each raw file is processed once, so a new version needs a new file name."""
    if not _has_raw_files(spark, landing_dir, feed):
        return stream_table(spark, landing_dir, feed.table, files_per_batch)
    reader = file_stream(spark, files_per_batch).option("recursiveFileLookup", True)
    return _to_landing_schema(
        reader.load(f"{landing_dir}/{feed.table}", "binaryFile", RAW_FILE_SCHEMA), feed
    )


def latest_download_order() -> list[Column]:
    """Return the latest-first sort order. Files can arrive late, so fetch time takes precedence over arrival order."""
    return [F.desc("fetched_at"), F.desc("file_id")]


def get_latest_records(df: DataFrame, *key_columns: str) -> DataFrame:
    """Return the record from the latest download for each key."""
    return first_row_per_key(df, key_columns, latest_download_order())


def get_latest_files(
    files: DataFrame, *key_columns: str, preferring: Sequence[Column] = ()
) -> DataFrame:
    """Return the top file for each key, ranked by `preferring` and then by latest download.

    Files are ranked without reading `body`. Only the selected bodies are then loaded and repartitioned across tasks.
    Parquet statistics let the scan skip archive data that arrived before the earliest selected file.
    """
    selected_ids = materialize(
        first_row_per_key(
            files.drop("body"), key_columns, [*preferring, *latest_download_order()]
        ).select("file_id")
    )
    file_count, min_file_id = selected_ids.agg(F.count("*"), F.min("file_id")).first()
    recent_files = files.where(F.col("file_id") >= min_file_id)
    return recent_files.join(
        with_join_hint(selected_ids, file_count), "file_id", "left_semi"
    ).repartition("file_id")


def get_latest_valid_files(
    files: DataFrame,
    subject: str,
    validate: Callable[[DataFrame], DataFrame],
    valid_condition: str,
) -> DataFrame:
    """Return each subject's latest file that satisfies the SQL predicate `valid_condition` after validation.

    The latest file is almost always valid, so older files are parsed only for subjects whose latest file is not.
    """
    latest_files = materialize(validate(get_latest_files(files, subject)))
    failed_subjects = broadcast_if_small(
        latest_files.where(f"({valid_condition}) IS NOT TRUE").select(subject)
    )
    fallback_files = validate(
        files.join(failed_subjects, subject, "left_semi").repartition("file_id")
    ).where(valid_condition)
    return latest_files.where(valid_condition).unionByName(
        get_latest_records(fallback_files, subject)
    )


def _has_raw_files(spark: SparkSession, landing_dir: str, feed: Feed) -> bool:
    return HadoopFiles(spark).exists(f"{landing_dir}/{feed.table}")


def _to_landing_schema(raw_files: DataFrame, feed: Feed) -> DataFrame:
    """Map raw files to the landing schema. They have no arrival order, so `file_id` is a stable hash per version."""
    relative_path = F.substring_index("path", f"/{feed.table}/", -1)
    return raw_files.select(
        F.xxhash64(relative_path, "modificationTime").alias("file_id"),
        F.regexp_extract("path", SUBJECT_PATH_PATTERN, 1).alias(feed.subject),
        relative_path.alias("path"),
        F.expr(
            "TIMESTAMP_NTZ '1970-01-01' + unix_micros(modificationTime) * INTERVAL 1 MICROSECOND AS fetched_at"
        ),
        F.col("content").cast("string").alias("body"),
    )
