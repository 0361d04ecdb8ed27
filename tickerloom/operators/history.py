"""Change detection and SCD Type 2 versioning across successive downloads.

A key can be downloaded any number of times, so its observations are never all sorted in one task. They are split into
chunks and sorted within each chunk, and only a chunk's first and last rows are compared with adjacent chunks. The
largest chunks span one minute, so the time range bounds the number of rows per key in the final pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.functions.dates import epoch_minutes
from tickerloom.operators.joins import broadcast_if_small
from tickerloom.operators.ranking import with_position
from tickerloom.session import materialize

DOWNLOAD_ORDER = ("fetched_at", "file_id")

# Downloads with the same timestamp, such as copies of one file, are first processed in chunks of this size.
FILES_PER_CHUNK = 100_000


def select_change_candidates(
    files: DataFrame, key_column: str, files_per_piece: int = FILES_PER_CHUNK
) -> DataFrame:
    """Return the files needed to detect changes, with `piece` as the chunk number within each key's downloads.

    A file whose body matches both the previous and next file in its chunk cannot be on either side of a change.
    """
    digests = materialize(
        files.select(key_column, *DOWNLOAD_ORDER, F.sha2("body", 256).alias("digest"))
    )
    window = Window.partitionBy(key_column, "piece").orderBy(*DOWNLOAD_ORDER)
    is_redundant = (F.col("digest") == F.lag("digest").over(window)) & (
        F.col("digest") == F.lead("digest").over(window)
    )
    candidates = (
        with_position(digests, [key_column], DOWNLOAD_ORDER)
        .withColumn("piece", F.expr(f"rows_before div {files_per_piece}"))
        .withColumn("is_inner", is_redundant)
        .where("is_inner IS NOT TRUE")
    )
    return files.join(
        broadcast_if_small(candidates.select("file_id", "piece")), "file_id"
    )


def changes(
    observations: DataFrame,
    key_columns: Sequence[str],
    value_columns: Sequence[str],
    files_per_piece: int = FILES_PER_CHUNK,
    piece_column: str | None = None,
) -> DataFrame:
    """Return each key's first observation and every observation whose `value_columns` differ from the previous one.

    `previous` holds the `file_id` and values of the previous observation, and is null for the first. Observations from
    `select_change_candidates` are already chunked; pass their `piece_column` to sort once instead of three times.
    """
    snapshot = F.struct("file_id", *value_columns)
    has_changed = " OR ".join(
        [
            "previous IS NULL",
            *(f"NOT ({name} <=> previous.{name})" for name in value_columns),
        ]
    )
    interior_row_salt = F.expr("IF(previous IS NULL OR _is_last, NULL, file_id)")
    df = observations.withColumns(
        {"previous": F.when(F.lit(False), snapshot), "_is_last": F.lit(True)}
    )
    time_chunk_keys = [
        ["fetched_at", F.expr(f"file_id div {files_per_piece}")],
        [epoch_minutes("fetched_at")],
    ]
    for chunk_key in (*([[piece_column]] if piece_column else time_chunk_keys), []):
        window = Window.partitionBy(
            *key_columns, *chunk_key, interior_row_salt
        ).orderBy(*DOWNLOAD_ORDER)
        updated_columns = {
            "previous": F.coalesce("previous", F.lag(snapshot).over(window)),
            "_is_last": F.col("_is_last") & F.isnull(F.lead("file_id").over(window)),
        }
        df = df.withColumns(updated_columns).where(f"_is_last OR {has_changed}")
    return df.where(has_changed).drop("_is_last")


def build_scd2_versions(
    observations: DataFrame, key_columns: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Build one row per key and run of equal values: 1-based `version`, `valid_from`, `valid_to` (null if current)."""
    minute_window = Window.partitionBy(*key_columns, "_minute").orderBy(*DOWNLOAD_ORDER)
    # The first and last rows of every minute share one partition per key; interior rows stay partitioned by minute.
    boundary_window = Window.partitionBy(
        *key_columns, F.expr("IF(_number = 1 OR _is_last, NULL, _minute)")
    ).orderBy(*DOWNLOAD_ORDER)
    preceding_window = boundary_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        changes(observations, key_columns, value_columns)
        .withColumn("_minute", epoch_minutes("fetched_at"))
        .withColumns(
            {
                "_number": F.row_number().over(minute_window),
                "valid_to": F.lead("fetched_at").over(minute_window),
            }
        )
        .withColumn("_is_last", F.isnull("valid_to"))
        .withColumns(
            {
                "valid_to": F.coalesce(
                    "valid_to", F.lead("fetched_at").over(boundary_window)
                ),
                "_in_earlier_minutes": F.sum(F.expr("IF(_is_last, _number, 0)")).over(
                    preceding_window
                ),
            }
        )
        .withColumn("_offset", F.first("_in_earlier_minutes").over(minute_window))
        .selectExpr(
            *key_columns,
            "int(coalesce(_offset, 0) + _number) AS version",
            *value_columns,
            "fetched_at AS valid_from",
            "valid_to",
        )
    )
