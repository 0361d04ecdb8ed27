"""Deduplicate lines across documents to remove boilerplate such as menus, footers and cookie notices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.structs import let, alias_columns
from tickerloom.llm.columns import (
    WHITESPACE,
    ascii_lower,
    row_key,
    text_or_empty,
    with_lookup,
)
from tickerloom.operators.joins import join_skewed
from tickerloom.session import materialize


def drop_duplicate_lines(
    docs: DataFrame, min_documents: int = 2, min_chars: int = 10
) -> DataFrame:
    """Drop lines found in at least `min_documents` documents from all but the one with the smallest `doc_id`.

    Text is split on line feeds. Lines are compared by 128-bit digest after trimming ASCII whitespace and lowercasing
    ASCII letters. Lines shorter than `min_chars` after trimming are always kept.

    Adds `n_lines` (the original line count), `dropped` (zero-based positions of the dropped lines) and `kept` (the
    remaining lines, unmodified). A null or empty text counts as one empty line. Rows with the same id count as one
    document, and null ids sort last.
    """
    lines = F.split(text_or_empty(), "\n")
    trimmed = F.btrim("line", F.lit(WHITESPACE))
    occurrences = materialize(
        docs.select(*alias_columns(row_key()), "text")
        .select("doc", "version", F.posexplode(lines).alias("position", "line"))
        .where(F.length(trimmed) >= min_chars)
        .select(
            "doc",
            "version",
            "position",
            F.unhex(F.md5(ascii_lower(trimmed))).alias("digest"),
        )
    )
    duplicate_lines = (
        occurrences.groupBy("digest")
        .agg(F.count_distinct("doc").alias("documents"), F.min("doc").alias("owner"))
        .where(F.col("documents") >= min_documents)
    )
    positions_to_drop = (
        join_skewed(occurrences, duplicate_lines, "digest")
        .where("doc <> owner")
        .groupBy("doc", "version")
        .agg(F.sort_array(F.collect_set("position")).alias("positions"))
    )

    def build_output_columns(lookup: Column) -> dict[str, Column]:
        dropped = F.coalesce(lookup.positions, F.array())

        def join_kept_lines(all_lines: Column) -> Column:
            positions = F.array_except(
                F.sequence(F.lit(0), F.size(all_lines) - 1), dropped
            )
            return F.array_join(
                F.transform(positions, lambda position: all_lines[position]), "\n"
            )

        return {
            "n_lines": F.size(lines).cast("bigint"),
            "dropped": dropped,
            "kept": let(lines, join_kept_lines),
        }

    return with_lookup(docs, positions_to_drop, row_key(), build_output_columns)
