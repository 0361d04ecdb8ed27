"""Sliding-window news sentiment per symbol, tolerant of late and duplicate headlines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickerloom.functions.dates import explode_date_range
from tickerloom.sources.tables import stream_table
from tickerloom.streaming.runner import start_stream
from tickerloom.warehouse.merge import MergeMode, merge, upsert
from tickerloom.warehouse.schema import TableSpec
from tickerloom.warehouse.store import Warehouse

WINDOW_DAYS = 7

COUNTED_HEADLINES = TableSpec(
    "counted_headlines",
    dict(symbol="string", date="date", url="string", sentiment_score="double"),
    key=("symbol", "date", "url", "sentiment_score"),
    date_column="date",
    period="month",
)
SLIDING_SENTIMENT = TableSpec(
    "sliding_sentiment",
    dict(
        symbol="string",
        window_start="date",
        headline_count="bigint",
        negative_count="bigint",
        mean_sentiment="double",
    ),
    key=("symbol", "window_start"),
    date_column="window_start",
    period="month",
)


def follow_sentiment(
    warehouse: Warehouse, news: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a streaming query that aggregates scored headlines into one row per symbol and seven-day window."""
    return start_stream(
        warehouse,
        "sentiment",
        news.select(*COUNTED_HEADLINES.columns),
        update_sentiment,
        every,
    )


def update_sentiment(warehouse: Warehouse, news: DataFrame) -> None:
    """Insert new headlines, then recompute the windows affected by the micro-batch.

    Headlines are pre-aggregated by symbol and date, which limits each symbol to one row per day. Only these daily
    aggregates are exploded into their seven windows, and only after the last shuffle.
    """
    headlines_table = warehouse.table(COUNTED_HEADLINES)
    merge(headlines_table, news.distinct(), MergeMode.STORED_WINS)

    date_bounds_df = news.selectExpr(
        f"explode(array(date - {WINDOW_DAYS - 1}, date + {WINDOW_DAYS - 1})) AS date"
    )
    affected_dates_df = news.selectExpr("symbol", "date", "true AS touched")
    windows_df = (
        headlines_table.read(headlines_table.folders_for(date_bounds_df))
        .unionByName(affected_dates_df, allowMissingColumns=True)
        .groupBy("symbol", "date")
        .agg(
            F.count("sentiment_score").alias("headlines"),
            F.expr("count_if(sentiment_score < 0) AS negatives"),
            F.sum("sentiment_score").alias("score_sum"),
            F.bool_or("touched").alias("touched"),
        )
        .repartition("symbol")
        .selectExpr(
            "*", f"{explode_date_range('date', before=WINDOW_DAYS - 1)} AS window_start"
        )
        .groupBy("symbol", "window_start")
        .agg(
            F.sum("headlines").alias("headline_count"),
            F.sum("negatives").alias("negative_count"),
            F.expr("sum(score_sum) / sum(headlines) AS mean_sentiment"),
            F.bool_or("touched").alias("touched"),
        )
    )
    upsert(warehouse.table(SLIDING_SENTIMENT), windows_df.where("touched"))


def stream_news_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all scored headlines into a scratch warehouse and return the seven-day sentiment summary."""
    warehouse = Warehouse.scratch(spark)
    follow_sentiment(
        warehouse, stream_table(spark, data_dir, "news_sentiment")
    ).awaitTermination()
    return warehouse.read(SLIDING_SENTIMENT)
