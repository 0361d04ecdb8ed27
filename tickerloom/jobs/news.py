"""Load news articles and score their sentiment."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession

from tickerloom.jobs.intake import fail_if_any, fail_on_rejected_files, quarantine
from tickerloom.operators.joins import broadcast_if_small
from tickerloom.operators.polarity import with_polarity
from tickerloom.operators.rows import first_row_per_key, spread
from tickerloom.session import run_concurrently, materialize
from tickerloom.sources.landing import NEWS, read_feed
from tickerloom.sources.news import (
    extract_articles,
    find_invalid_articles,
    screen_news_files,
    filter_valid_articles,
)
from tickerloom.sources.tables import read_table
from tickerloom.warehouse.merge import (
    MergeResult,
    MergeMode,
    find_new_rows,
    append,
    insert_new_rows,
    upsert,
)
from tickerloom.warehouse.schema import NEWS_SENTIMENT, TableSpec
from tickerloom.warehouse.store import Warehouse

REJECTED_ARTICLES = TableSpec(
    "rejected_articles",
    dict(
        file_id="bigint",
        position="int",
        symbol="string",
        headline="string",
        published_at="string",
        url="string",
        reason="string",
    ),
    key=("file_id", "position"),
)
# Written last so that files from an interrupted run are reprocessed.
LOADED_NEWS_FILES = TableSpec(
    "loaded_news_files", dict(file_id="bigint"), key=("file_id",)
)


def load_news(
    warehouse: Warehouse,
    landing: str,
    lexicon: DataFrame,
    symbols: Collection[str] | None = None,
    mode: MergeMode = MergeMode.STORED_WINS,
    strict: bool = False,
    scorer: Callable[[DataFrame, DataFrame], DataFrame] = with_polarity,
) -> MergeResult:
    """Merge the earliest record per symbol and URL, using the headline `polarity` from `scorer` as its score.

    Each file contains only recent articles, so all files are considered, not just the latest. In `STORED_WINS` mode,
    previously loaded files are not reparsed and existing articles are not rescored.
    """
    warehouse.create(NEWS_SENTIMENT)
    news_table = warehouse.table(NEWS_SENTIMENT)
    loaded_files_table = warehouse.table(LOADED_NEWS_FILES)
    insert_only = MergeMode(mode) is MergeMode.STORED_WINS
    files = spread(read_feed(warehouse.spark, landing, NEWS, symbols), "file_id")
    if insert_only and loaded_files_table.exists():
        new_file_ids = broadcast_if_small(
            files.select("file_id").join(
                loaded_files_table.read(), "file_id", "left_anti"
            )
        )
        files = files.join(new_file_ids, "file_id", "left_semi")
    screened_files = materialize(screen_news_files(files))
    articles = extract_articles(screened_files)
    invalid_df = find_invalid_articles(articles)
    if strict:
        fail_on_rejected_files(screened_files)
        fail_if_any(
            invalid_df.select("file_id", "position", "reason"),
            "Some articles were rejected",
        )
    deduped_df = first_row_per_key(
        filter_valid_articles(articles),
        NEWS_SENTIMENT.key,
        ["fetched_at", "file_id", "position"],
    )
    deduped_df = deduped_df.select("symbol", "url", "date", "headline", "source")

    def add_sentiment_score(df: DataFrame) -> DataFrame:
        return scorer(df, lexicon).withColumnRenamed("polarity", "sentiment_score")

    def write_articles() -> MergeResult:
        if not insert_only:
            return upsert(news_table, add_sentiment_score(deduped_df))
        version = news_table.version()
        return append(
            news_table,
            add_sentiment_score(
                find_new_rows(news_table, materialize(deduped_df), version)
            ),
            version,
        )

    merge_result, *_ = run_concurrently(
        warehouse.spark,
        write_articles,
        lambda: quarantine(warehouse, NEWS, screened_files),
        lambda: insert_new_rows(
            warehouse.table(REJECTED_ARTICLES), invalid_df.hint("rebalance", "file_id")
        ),
    )
    insert_new_rows(loaded_files_table, screened_files.select("file_id"))
    return merge_result


def news_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the news feed and return the newly inserted articles with their sentiment scores."""
    warehouse = Warehouse.scratch(spark, data_dir, NEWS_SENTIMENT)
    return load_news(
        warehouse, data_dir, read_table(spark, data_dir, "sentiment_lexicon")
    ).loaded()
