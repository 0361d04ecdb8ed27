"""Join streamed articles to the next streamed bar for their symbol, regardless of arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickerloom.functions.dates import MAX_DAYS_TO_NEXT_BAR, explode_date_range
from tickerloom.operators.joins import join_skewed
from tickerloom.operators.rows import first_row_per_key, spread
from tickerloom.session import run_concurrently, materialize
from tickerloom.sources.landing import NEWS, stream_feed
from tickerloom.sources.news import (
    extract_articles,
    screen_news_files,
    filter_valid_articles,
)
from tickerloom.sources.staged import get_latest_staged_lines
from tickerloom.sources.tables import stream_table
from tickerloom.streaming.line_log import (
    LOGGED_COLUMNS,
    get_current_bars,
    line_log_spec,
)
from tickerloom.streaming.runner import start_stream
from tickerloom.warehouse.merge import insert_new_rows, upsert
from tickerloom.warehouse.schema import TableSpec
from tickerloom.warehouse.store import Warehouse
from tickerloom.warehouse.table import Table

NEWS_PRICE_LOG = line_log_spec("news_price_lines")
MATCHED_ARTICLES = TableSpec(
    "matched_articles",
    dict(
        symbol="string",
        url="string",
        news_date="date",
        trade_date="date",
        close_price="double",
        volume="bigint",
    ),
    key=("symbol", "news_date", "url"),
    date_column="news_date",
    period="month",
)

_NEWS_DAYS_OF_BAR = (
    f"{explode_date_range('date', before=MAX_DAYS_TO_NEXT_BAR)} AS news_date"
)
_BAR_DAYS_OF_NEWS = (
    f"{explode_date_range('news_date', after=MAX_DAYS_TO_NEXT_BAR)} AS date"
)


def follow_news_and_prices(
    warehouse: Warehouse,
    news_files: DataFrame,
    lines: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that matches each article to its symbol's first bar on or shortly after the publication date.

    Both inputs feed one query, so the table has a single writer. Spark's stream-stream join is unsuitable because it
    cannot retract a match when an earlier bar or a correction arrives.
    """
    arrivals = news_files.unionByName(
        lines.select(*LOGGED_COLUMNS), allowMissingColumns=True
    )
    return start_stream(warehouse, "news_prices", arrivals, update_matches, every)


def update_matches(warehouse: Warehouse, arrivals: DataFrame) -> None:
    """Match new articles to bars, and rematch stored articles that the incoming price lines may affect."""
    log = warehouse.table(NEWS_PRICE_LOG)
    matches_table = warehouse.table(MATCHED_ARTICLES)
    lines = materialize(
        get_latest_staged_lines(
            arrivals.where("line_id IS NOT NULL").select(*LOGGED_COLUMNS)
        )
    )
    files = spread(
        arrivals.where("file_id IS NOT NULL").select(
            "file_id", "symbol", "fetched_at", "body"
        ),
        "file_id",
    )
    new_articles = filter_valid_articles(
        extract_articles(screen_news_files(files))
    ).selectExpr("symbol", "date AS news_date", "url")

    affected_keys = lines.selectExpr("symbol", _NEWS_DAYS_OF_BAR).distinct()
    stale_matches = join_skewed(
        matches_table.read(matches_table.folders_for(affected_keys)),
        affected_keys,
        affected_keys.columns,
        "left_semi",
    )
    articles = materialize(
        new_articles.unionByName(stale_matches.select(*new_articles.columns)).distinct()
    )
    matches = join_skewed(
        articles, _find_next_bars(log, lines, articles), affected_keys.columns, "left"
    )
    run_concurrently(
        warehouse.spark,
        lambda: insert_new_rows(log, lines),
        lambda: upsert(matches_table, matches),
    )


def _find_next_bars(log: Table, lines: DataFrame, articles: DataFrame) -> DataFrame:
    """Find the next bar for each symbol and news date. The lookup is shared by all articles with that key."""
    candidate_dates = (
        articles.select("news_date").distinct().selectExpr(_BAR_DAYS_OF_NEWS)
    )
    candidate_bars = get_current_bars(log, lines, candidate_dates).selectExpr(
        "symbol", _NEWS_DAYS_OF_BAR, "date AS trade_date", "close_price", "volume"
    )
    return first_row_per_key(candidate_bars, ["symbol", "news_date"], ["trade_date"])


def stream_news_price_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all news files and staged lines, and return each article joined to its symbol's next bar."""
    warehouse = Warehouse.scratch(spark)
    lines = stream_table(spark, data_dir, "staging_stock_prices")
    follow_news_and_prices(
        warehouse, stream_feed(spark, data_dir, NEWS), lines
    ).awaitTermination()
    return warehouse.read(MATCHED_ARTICLES)
