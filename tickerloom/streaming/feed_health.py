"""Hourly feed health metrics. The state is only a few counters per feed and hour, so it uses Spark's state store."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickerloom.operators.rows import union_all, with_column_no_pushdown
from tickerloom.sources.documents import (
    API_ERROR_SCHEMA,
    API_ERROR_STATUS_SQL,
    parse_body,
)
from tickerloom.sources.landing import FILINGS, MACRO, NEWS, QUOTES, stream_feed
from tickerloom.streaming.runner import create_small_state_session, start_stream
from tickerloom.warehouse.merge import upsert
from tickerloom.warehouse.schema import TableSpec
from tickerloom.warehouse.store import Warehouse

MONITORED_FEEDS = {"quotes": QUOTES, "filings": FILINGS, "macro": MACRO, "news": NEWS}

FEED_HEALTH = TableSpec(
    "feed_health",
    dict(
        feed="string",
        hour_start="timestamp_ntz",
        **dict.fromkeys(
            ["file_count", "body_bytes", "unreadable_files", "error_replies"], "bigint"
        ),
    ),
    key=("feed", "hour_start"),
)


def aggregate_hourly_health(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Count files, bytes, unreadable files and API errors per feed and download hour, for batch or streaming input."""
    files = union_all(
        feed_files.selectExpr(f"'{name}' AS feed", "fetched_at", "body")
        for name, feed_files in feeds.items()
    )
    return (
        with_column_no_pushdown(
            files,
            "refused",
            parse_body(API_ERROR_SCHEMA, f"{API_ERROR_STATUS_SQL} IS NOT NULL"),
        )
        .groupBy("feed", F.window("fetched_at", "1 hour"))
        .agg(
            F.count("*").alias("file_count"),
            F.expr("sum(coalesce(octet_length(body), 0)) AS body_bytes"),
            F.expr("count_if(refused IS NULL) AS unreadable_files"),
            F.count_if("refused").alias("error_replies"),
        )
        .selectExpr("feed", "window.start AS hour_start", "* EXCEPT (feed, window)")
    )


def stream_monitored_feeds(
    spark: SparkSession, landing_dir: str, files_per_batch: int | None = None
) -> dict[str, DataFrame]:
    """Return a streaming DataFrame for each feed in the landing zone, keyed by feed name."""
    session = create_small_state_session(spark)
    return {
        name: stream_feed(session, landing_dir, feed, files_per_batch)
        for name, feed in MONITORED_FEEDS.items()
    }


def follow_feed_health(
    warehouse: Warehouse, feeds: Mapping[str, DataFrame], every: str | None = None
) -> StreamingQuery:
    """Start a query that updates the feed health table from the given file streams."""
    return start_stream(
        warehouse, "feed_health", aggregate_hourly_health(feeds), store_health, every
    )


def store_health(warehouse: Warehouse, changed_hours: DataFrame) -> None:
    upsert(warehouse.table(FEED_HEALTH), changed_hours)


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all landed files and return file volume, unreadable files and API errors per feed and hour."""
    warehouse = Warehouse.scratch(spark)
    follow_feed_health(
        warehouse, stream_monitored_feeds(spark, data_dir)
    ).awaitTermination()
    return warehouse.read(FEED_HEALTH)
