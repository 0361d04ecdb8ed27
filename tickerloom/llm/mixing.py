"""Mix sources to target weights by upsampling small sources and downsampling large ones.

Each source gets a word budget, filled with as many full epochs as fit and then a weighted sample without replacement.
Each document's sampling key is an exponential variate divided by its quality, and the smallest keys are selected
(Efraimidis and Spirakis, "Weighted random sampling with a reservoir", 2006). Keys are sorted and cumulative sizes
computed over range partitions, so a source of any size is distributed across all tasks. The result is one cutoff per
source, which is applied without shuffling the documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.structs import make_struct
from tickerloom.llm.columns import (
    WORD_PATTERN,
    text_or_empty,
    with_struct_fields,
    with_lookup,
)
from tickerloom.operators.joins import broadcast_if_small, join_null_safe
from tickerloom.operators.ranking import with_position
from tickerloom.session import materialize

# Matches any character other than letters, digits, whitespace and common sentence punctuation.
NOISE_PATTERN = r"""[^\p{L}\p{M}\p{N}\s.,;:'"()?-]"""
NOISE_PENALTY = 50
MIN_QUALITY = 1e-9
UNIFORM_BITS = 52


def cleanliness_score() -> Column:
    """Return a heuristic quality weight: 1 for plain prose, and 0.5 when 2% of the characters are noise."""
    noise_ratio = F.regexp_count(text_or_empty(), F.lit(NOISE_PATTERN)) / F.greatest(
        F.length(text_or_empty()), F.lit(1)
    )
    return 1 / (1 + NOISE_PENALTY * noise_ratio)


def assign_cyclic_weights(
    docs: DataFrame, pattern: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign each `source` a `weight` by cycling through `pattern`, with sources in code point order, nulls last."""
    sources = docs.select("source", F.isnull("source").alias("unnamed")).distinct()
    weight = F.lit(list(pattern))[F.col("rows_before") % len(pattern)]
    return with_position(sources, [], ["unnamed", "source"]).select(
        "source", weight.alias("weight")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    quality: Column | None = None,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document go into a mix of `budget_share` times the corpus word count.

    The budget is split in proportion to the `weight` of each `source` in `weights`; null is treated as a regular
    source. Each source is capped at `max_epochs` times its size, and any excess is redistributed to the others by
    weight. Sources without a positive weight contribute nothing. `quality` (default `cleanliness_score()`) is the
    sampling weight for the final partial epoch; documents with a null or non-positive quality are sampled last.

    Adds `size` (word count; 0 for null text), `draw` (the sampling key), the source's `source_size` and `target`, and
    `copies`. A source's word count deviates from its target by at most half the document at the cutoff. Keys derive
    from a hash of seed, id and text, so results are deterministic and rows with equal id and text are sampled together.
    """
    random_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - UNIFORM_BITS
    )
    uniform = (random_bits + 0.5) / 2.0**UNIFORM_BITS
    sampling_weight = F.greatest(
        cleanliness_score() if quality is None else quality, F.lit(MIN_QUALITY)
    )
    word_count = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("bigint")
    keyed_docs = with_struct_fields(
        docs, make_struct(size=word_count, draw=-F.ln(uniform) / sampling_weight)
    )

    sizes_by_key = materialize(
        keyed_docs.groupBy("source", "draw").agg(F.sum("size").alias("size"))
    )
    source_sizes = sizes_by_key.groupBy("source").agg(
        F.sum("size").alias("source_size")
    )
    positive_weights = (
        weights.where("weight > 0")
        .groupBy("source")
        .agg(F.max("weight").cast("double").alias("weight"))
    )
    weighted_sources = materialize(
        join_null_safe(source_sizes, positive_weights, ["source"], "left")
    )
    full_epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    budgets = _allocate_budget(weighted_sources, budget_share, max_epochs).withColumn(
        "epochs", full_epochs
    )
    cumulative_sizes = with_position(
        sizes_by_key.where("size > 0"), ["source"], ["draw"], "size"
    )
    cutoffs = (
        join_null_safe(cumulative_sizes, broadcast_if_small(budgets), ["source"])
        .where("rows_before + size / 2 <= target - epochs * source_size")
        .groupBy("source")
        .agg(F.max("draw").alias("cutoff"))
    )
    sampling_plan = broadcast_if_small(
        join_null_safe(budgets, cutoffs, ["source"], "left")
    )

    def build_output_columns(lookup: Column) -> dict[str, Column]:
        copies = lookup.epochs + F.when(F.col("draw") <= lookup.cutoff, 1).otherwise(0)
        return {
            "source_size": lookup.source_size,
            "target": lookup.target,
            "copies": copies,
        }

    return with_lookup(
        keyed_docs, sampling_plan, {"source": F.col("source")}, build_output_columns
    )


def explode_epochs(mixed: DataFrame) -> DataFrame:
    """Repeat each row of the `mix_sources` output `copies` times, adding a one-based `epoch` column."""
    return mixed.where("copies > 0").withColumn(
        "epoch", F.explode(F.sequence(F.lit(1), "copies"))
    )


def _allocate_budget(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's `target`: its weight times a common scale factor, capped at its capacity.

    Uses water-filling: the scale increases until the uncapped sources absorb the budget left by the capped ones.
    """
    weight = F.coalesce("weight", F.lit(0.0))
    capacity = F.col("source_size") * max_epochs
    scale, prev_n_capped = 0.0, None
    while True:
        is_capped = weight * scale > capacity
        total_words, n_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, capacity)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.select(
                "source",
                "source_size",
                F.least(weight * scale, capacity).alias("target"),
            )
        scale = max(
            scale, (budget_share * total_words - (capped_words or 0)) / uncapped_weight
        )
        prev_n_capped = n_capped
