"""News deduplication and daily aggregation. News can be heavily skewed by symbol, so run before any window or join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_articles(news: DataFrame) -> DataFrame:
    """Deduplicate articles by symbol and URL, keeping the earliest date and breaking ties by lowest score.

    Scores are between -1 and 1, so date and score fit one numeric sort key. Unlike a struct it allows hash aggregation.
    """
    first_score = F.expr(
        "min_by(sentiment_score, 4 * unix_date(date) + sentiment_score) AS sentiment_score"
    )
    return news.groupBy("symbol", "url").agg(F.min("date").alias("date"), first_score)


def aggregate_daily_news(news: DataFrame) -> DataFrame:
    """Return the row count (`articles`) and total sentiment score (`score_sum`) per symbol and day."""
    return news.groupBy("symbol", "date").agg(
        F.count("*").alias("articles"), F.sum("sentiment_score").alias("score_sum")
    )
