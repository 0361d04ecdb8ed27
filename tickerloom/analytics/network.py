"""Graph analytics on companies co-mentioned in news stories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.operators.joins import join_skewed
from tickerloom.operators.overlap import find_connected_symbols, count_shared_stories
from tickerloom.operators.pagerank import page_rank
from tickerloom.sources.tables import read_table

# Pairs with fewer shared stories are treated as coincidental and get no edge.
MIN_SHARED_STORIES = 3


def get_distinct_mentions(news: DataFrame) -> DataFrame:
    """Return distinct (symbol, url) pairs. Filtering nulls here lets all consumers in a plan reuse the same shuffle."""
    return (
        news.where("symbol IS NOT NULL AND url IS NOT NULL")
        .select("symbol", "url")
        .distinct()
    )


def build_co_mention_edges(news: DataFrame) -> DataFrame:
    """Build the edge list of co-mentioned symbols, weighted by shared story count."""
    return count_shared_stories(get_distinct_mentions(news), MIN_SHARED_STORIES)


def compute_edge_similarities(news: DataFrame) -> DataFrame:
    """Compute each edge's `jaccard` similarity: intersection over union of the two symbols' stories."""
    story_counts = get_distinct_mentions(news).groupBy("symbol").count()
    edges = build_co_mention_edges(news)
    for suffix in "ab":
        edges = join_skewed(
            edges,
            story_counts.toDF(f"symbol_{suffix}", f"stories_{suffix}"),
            f"symbol_{suffix}",
        )
    jaccard_sql = "shared_stories / (stories_a + stories_b - shared_stories) AS jaccard"
    return edges.selectExpr("symbol_a", "symbol_b", "shared_stories", jaccard_sql)


def find_co_mention_components(news: DataFrame) -> DataFrame:
    """Label each symbol with the ID (minimum symbol) and size of its connected component."""
    roots = find_connected_symbols(get_distinct_mentions(news), MIN_SHARED_STORIES)
    non_root_counts = roots.groupBy(F.col("root").alias("group_symbol")).agg(
        F.count("*").alias("others")
    )
    components = (
        news.select("symbol").distinct().join(roots, F.expr("symbol = node"), "left")
    )
    components = components.selectExpr(
        "symbol", "coalesce(root, symbol) AS group_symbol"
    )
    components_with_counts = join_skewed(
        components, non_root_counts, "group_symbol", "left"
    )
    return components_with_counts.selectExpr(
        "symbol", "group_symbol", "coalesce(others, 0) + 1 AS group_size"
    )


def compute_centrality(news: DataFrame) -> DataFrame:
    """Compute each symbol's degree and its PageRank with edges weighted by shared story count."""
    return page_rank(
        news.select("symbol").distinct(), build_co_mention_edges(news)
    ).withColumnRenamed("node", "symbol")


def co_mentioned_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of companies that share at least three news stories."""
    return compute_edge_similarities(read_table(spark, data_dir, "news_sentiment"))


def co_mention_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of the co-mention graph."""
    return find_co_mention_components(read_table(spark, data_dir, "news_sentiment"))


def co_mention_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's centrality in the co-mention graph."""
    return compute_centrality(read_table(spark, data_dir, "news_sentiment"))
