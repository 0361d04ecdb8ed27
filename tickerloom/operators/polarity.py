"""Lexicon-based sentiment scoring for headlines.

Words are matched by a join, which Spark runs as a broadcast join while the lexicon is small. Their weights are then
aggregated per headline in the task that tokenised it, so individual words are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.text import ascii_words

# A sum of word weights s is normalised to s / sqrt(s * s + NORMALISATION_ALPHA).
NORMALISATION_ALPHA = 15


def normalise_score(total_sql: str) -> Column:
    """Normalise a sum of word weights to (-1, 1), rounded to four decimal places."""
    return F.expr(
        f"round(({total_sql}) / sqrt(pow({total_sql}, 2) + {NORMALISATION_ALPHA}), 4)"
    )


def explode_terms(rows: DataFrame, terms: Column) -> DataFrame:
    """Explode `terms` into `_term`, with a hash of the source row as `_row_id`.

    Input rows must be distinct, and a row without terms yields one null term. Only the first term carries the source
    `_row`, so the cost is linear rather than quadratic in the text's length.
    """
    row_struct = F.struct(*rows.columns)
    return (
        rows.select(
            F.md5(F.to_json(row_struct)).alias("_row_id"),
            row_struct.alias("_row"),
            terms.alias("_terms"),
        )
        .select(
            "_row_id",
            F.inline(
                F.arrays_zip(
                    F.array("_row").alias("_row"), F.coalesce("_terms", F.array())
                )
            ),
        )
        .toDF("_row_id", "_row", "_term")
    )


def aggregate_terms_by_row(
    weighted_terms: DataFrame, **aggregates: Column
) -> DataFrame:
    """Group exploded terms back into their source rows, with `aggregates` over the terms that have a `weight`."""
    return (
        weighted_terms.where("weight IS NOT NULL OR _row IS NOT NULL")
        .groupBy("_row_id")
        .agg(
            F.collect_list("_row")[0].alias("_row"),
            *(expr.alias(name) for name, expr in aggregates.items()),
        )
        .select("_row.*", *aggregates)
    )


def with_polarity(rows: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add `matched_words` and `polarity` to distinct rows that have a `headline`. Both are 0 if no word matches."""
    return aggregate_terms_by_row(
        explode_terms(rows, ascii_words("headline")).join(
            lexicon, F.expr("lower(_term) = token"), "left"
        ),
        matched_words=F.count("weight").cast("int"),
        polarity=normalise_score("coalesce(sum(weight), 0)"),
    )
