"""Exact story co-occurrence counts between symbols, avoiding a full self-join on market-wide stories.

Stories that mention the same set of symbols are first collapsed into one. A prefix filter is then applied: two symbols
that share `minimum` stories still share one after each defers its `minimum - 1` widest (those with the most symbols).
Candidate pairs are generated from the remaining stories, and deferred stories are looked up for those candidates only.
No story is dropped or capped: any remaining wide story is split across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.operators.components import connected_components
from tickerloom.operators.joins import join_skewed
from tickerloom.operators.rows import top_n_per_key
from tickerloom.session import materialize

WIDE_STORY_THRESHOLD = 256


def count_shared_stories(
    mentions: DataFrame, minimum: int, wide_threshold: int = WIDE_STORY_THRESHOLD
) -> DataFrame:
    """Return `symbol_a`, `symbol_b` and `shared_stories` for pairs that share at least `minimum` URLs.

    `mentions` must contain distinct (`symbol`, `url`) rows.
    """
    deduplicated = materialize(
        join_skewed(mentions, _group_stories_by_symbol_set(mentions), "url")
    )
    return _find_cross_component_pairs(
        deduplicated.selectExpr("*", "symbol AS component", "false AS settled"),
        minimum,
        wide_threshold,
    )


def find_connected_symbols(
    mentions: DataFrame, minimum: int, wide_threshold: int = WIDE_STORY_THRESHOLD
) -> DataFrame:
    """Return the `connected_components` of the `count_shared_stories` pairs, without generating redundant edges.

    A symbol set mentioned by at least `minimum` stories is a clique, so a star graph is enough to connect it. The
    remaining stories only generate pairs across the resulting components.
    """
    deduplicated = materialize(
        join_skewed(mentions, _group_stories_by_symbol_set(mentions), "url")
    )
    star_components = connected_components(
        deduplicated.where(f"stories >= {minimum}").select("symbol", "first_symbol")
    )
    remaining = join_skewed(
        deduplicated.where(f"stories < {minimum}"),
        star_components.toDF("symbol", "root"),
        "symbol",
        "left",
    )
    remaining = remaining.selectExpr(
        *deduplicated.columns, "coalesce(root, symbol) AS component"
    )
    largest_components = (
        remaining.groupBy("url", "component")
        .count()
        .groupBy("url")
        .agg(F.expr("max((count, component)) AS largest"))
    )
    cross_component = join_skewed(remaining, largest_components, "url").where(
        "largest.count < width"
    )
    cross_component = materialize(
        cross_component.selectExpr(
            *remaining.columns, "component = largest.component AS settled"
        )
    )
    return connected_components(
        star_components.union(
            _find_cross_component_pairs(
                cross_component, minimum, wide_threshold
            ).select("symbol_a", "symbol_b")
        )
    )


def _find_cross_component_pairs(
    mentions: DataFrame, minimum: int, wide_threshold: int
) -> DataFrame:
    """Return pairs of symbols from different components that share at least `minimum` stories.

    All of a story's `settled` symbols must belong to the same `component`.
    """
    wide_mentions = mentions.where(f"width > {wide_threshold}")
    if wide_mentions.isEmpty():
        return _count_cooccurrences(mentions, wide_threshold).where(
            f"shared_stories >= {minimum}"
        )

    widest_mentions = top_n_per_key(
        wide_mentions.where(f"stories < {minimum}"),
        ["symbol"],
        [F.desc("width"), "url"],
        minimum - 1,
    )
    widest_mentions = widest_mentions.selectExpr(
        "*", "sum(stories) OVER (PARTITION BY symbol ORDER BY place) AS stories_so_far"
    )
    deferred = materialize(
        widest_mentions.where(f"stories_so_far < {minimum}").select("symbol", "url")
    )
    candidates = _count_cooccurrences(
        mentions.join(deferred, ["symbol", "url"], "left_anti"), wide_threshold
    )
    return _add_deferred_story_counts(candidates, deferred, wide_mentions).where(
        f"shared_stories >= {minimum}"
    )


def _group_stories_by_symbol_set(mentions: DataFrame) -> DataFrame:
    """Return one `url` per set of two or more symbols, with its `width`, `first_symbol` and number of `stories`.

    Sets are identified by a 128-bit fingerprint, aggregated with XOR to avoid collecting a story's symbols.
    """
    fingerprint = [
        F.expr(f"bit_xor(xxhash64({seed}, symbol)) AS half_{seed}") for seed in (1, 2)
    ]
    return (
        mentions.groupBy("url")
        .agg(
            F.count("*").alias("width"),
            F.min("symbol").alias("first_symbol"),
            *fingerprint,
        )
        .where("width > 1")
        .groupBy("half_1", "half_2", "width", "first_symbol")
        .agg(F.min("url").alias("url"), F.count("*").alias("stories"))
        .select("url", "width", "first_symbol", "stories")
    )


def _count_cooccurrences(mentions: DataFrame, block_size: int) -> DataFrame:
    """Count shared stories per symbol pair. Each story's symbols are hashed into blocks to salt the join key."""
    num_blocks_sql = f"ceil(width / {block_size})"
    left = mentions.where("NOT settled").selectExpr(
        "url",
        "symbol AS other",
        "component AS other_component",
        f"explode(sequence(0, {num_blocks_sql} - 1)) AS block",
    )
    right = mentions.selectExpr(
        "*", f"pmod(xxhash64(symbol), {num_blocks_sql}) AS block"
    )
    return (
        left.join(right.hint("merge"), ["url", "block"])
        .where("(settled OR other < symbol) AND other_component != component")
        .groupBy(
            F.least("other", "symbol").alias("symbol_a"),
            F.greatest("other", "symbol").alias("symbol_b"),
        )
        .agg(F.sum("stories").alias("shared_stories"))
    )


def _add_deferred_story_counts(
    candidates: DataFrame, deferred: DataFrame, wide_mentions: DataFrame
) -> DataFrame:
    """Add to each pair's count the stories that were deferred by either symbol and mention both."""
    deferred_urls = deferred.groupBy("symbol").agg(F.collect_list("url").alias("urls"))
    with_urls_a = join_skewed(
        candidates, deferred_urls.toDF("symbol_a", "urls_a"), "symbol_a", "left"
    )
    lookups = (
        join_skewed(
            with_urls_a, deferred_urls.toDF("symbol_b", "urls_b"), "symbol_b", "left"
        )
        .selectExpr(
            "*",
            "explode_outer(array_union(coalesce(urls_a, array()), coalesce(urls_b, array()))) AS url",
        )
        .selectExpr(
            *candidates.columns,
            "url",
            "IF(array_contains(urls_a, url), symbol_b, symbol_a) AS symbol",
        )
    )
    return (
        lookups.join(wide_mentions, ["symbol", "url"], "left")
        .groupBy("symbol_a", "symbol_b")
        .agg(
            F.expr("max(shared_stories) + coalesce(sum(stories), 0) AS shared_stories")
        )
    )
