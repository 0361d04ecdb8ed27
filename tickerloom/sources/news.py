"""Parsing and validation for the news feed. Each file holds recent articles for one symbol."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickerloom.functions.json_values import (
    are_optional_strings,
    json_string,
    strict_utc_date,
)
from tickerloom.sources.documents import explode_entries, validate_entries

NEWS_SCHEMA = "articles array<struct<title variant, publishedAt variant, url variant, source struct<name variant>>>"

# The provider's placeholder title for a withdrawn article.
REMOVED_TITLE = "[Removed]"

_ARTICLES = f"""
    transform(document.articles, article ->
        CASE WHEN article IS NOT NULL
              AND {are_optional_strings("article.title", "article.publishedAt", "article.url", "article.source.name")}
        THEN struct(
            {json_string("article.title")} AS headline,
            {json_string("article.publishedAt")} AS published_at,
            {json_string("article.url")} AS url,
            {json_string("article.source.name")} AS source)
        END)"""


def screen_news_files(files: DataFrame) -> DataFrame:
    """Parse and validate news files, adding `status` and the parsed articles as `entries`."""
    return validate_entries(files, NEWS_SCHEMA, _ARTICLES)


def extract_articles(validated_files: DataFrame) -> DataFrame:
    """Explode valid files into one row per article. `date` is the UTC publication date, or null if unparseable."""
    return explode_entries(validated_files, "symbol").selectExpr(
        "*", f"{strict_utc_date('published_at')} AS date"
    )


def filter_valid_articles(articles: DataFrame) -> DataFrame:
    """Keep articles that have a URL, a date and a headline that can be scored."""
    return articles.where(
        f"url IS NOT NULL AND date IS NOT NULL AND headline NOT IN ('', '{REMOVED_TITLE}')"
    )


def find_invalid_articles(articles: DataFrame) -> DataFrame:
    """Return articles with a missing URL or an invalid timestamp, adding a `reason` column."""
    invalid_articles = articles.where("url IS NULL OR date IS NULL")
    return invalid_articles.selectExpr(
        "*", "IF(url IS NULL, 'missing_url', 'invalid_time') AS reason"
    )
