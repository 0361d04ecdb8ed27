"""Parsing and validation for the quote feed: price files (daily bars) and company files (name and sector)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickerloom.functions.json_values import (
    DATE_PATTERN,
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    MAX_DECIMAL_LITERAL,
    are_optional_strings,
    is_absent,
    json_string,
    matches,
)
from tickerloom.operators.rows import with_column_no_pushdown
from tickerloom.sources.documents import (
    API_ERROR_SCHEMA,
    API_ERROR_STATUS_SQL,
    explode_entries,
    entries_status,
    parse_body,
    with_status,
)
from tickerloom.sources.landing import IS_SNAPSHOT

IS_PRICE_FILE = IS_SNAPSHOT
IS_COMPANY_FILE = "endswith(path, '_metadata.json')"
FILE_KIND_SQL = f"CASE WHEN {IS_PRICE_FILE} THEN 'prices' WHEN {IS_COMPANY_FILE} THEN 'company' ELSE 'stray' END"

# The provider's field names for the time series and its bars.
TIME_SERIES_FIELD = "`Time Series (Daily)`"
BAR_FIELDS = ("`1. open`", "`2. high`", "`3. low`", "`4. close`", "`5. volume`")


def _series_schema(leaf_type: str) -> str:
    return f"{TIME_SERIES_FIELD} map<string, struct<{', '.join(f'{field} {leaf_type}' for field in BAR_FIELDS)}>>"


PRICE_SCHEMA = f"{_series_schema('string')}, {API_ERROR_SCHEMA}"
COMPANY_SCHEMA = f"Symbol variant, Name variant, Sector variant, {API_ERROR_SCHEMA}"

# Bars far outnumber other entries, so they are parsed as plain strings and validated with a single regex per bar.
_BAR_TEXT = " || ' ' || ".join(
    ["day.key", *(f"day.value.{field}" for field in BAR_FIELDS)]
)
_BARS = f"""
    transform(
        transform(map_entries(document.{TIME_SERIES_FIELD}), day ->
            CASE WHEN {matches(_BAR_TEXT, f"{DATE_PATTERN}(?: {DECIMAL_PATTERN}){{4}} {INTEGER_PATTERN}")} THEN struct(
                try_cast(day.key AS date) AS date,
                double(day.value.`1. open`) AS open_price,
                double(day.value.`2. high`) AS high,
                double(day.value.`3. low`) AS low,
                double(day.value.`4. close`) AS close_price,
                try_cast(day.value.`5. volume` AS bigint) AS volume)
            END),
        bar -> CASE WHEN bar.date IS NOT NULL AND bar.volume IS NOT NULL
            AND greatest(abs(bar.open_price), abs(bar.high), abs(bar.low), abs(bar.close_price)) <= {MAX_DECIMAL_LITERAL}
            THEN bar END)"""

# Parsing as strings loses whether a number was quoted. Only files with an unquoted number are re-parsed to check.
_ALL_STRINGS = are_optional_strings(*[f"bar.{field}" for field in BAR_FIELDS])
_HAS_UNQUOTED_NUMBER = rf"""
    body RLIKE r'"\s*+:\s*+[-0-9]'
    AND {parse_body(_series_schema("variant"), f"exists(map_values(document.{TIME_SERIES_FIELD}), bar -> NOT ({_ALL_STRINGS}))")}"""

_PRICE_FILE = (
    f"struct({API_ERROR_STATUS_SQL} AS refusal, coalesce({_BARS}, array()) AS bars)"
)
_COMPANY_FILE = f"""
    struct(
        {API_ERROR_STATUS_SQL} AS refusal,
        CASE WHEN {is_absent("document.Symbol")} OR {json_string("document.Symbol")} = '' THEN 'missing_symbol'
             WHEN {are_optional_strings("document.Symbol", "document.Name", "document.Sector")} THEN 'ok'
             ELSE 'malformed'
        END AS status,
        struct(
            {json_string("document.Symbol")} AS symbol,
            coalesce({json_string("document.Name")}, '') AS company_name,
            coalesce({json_string("document.Sector")}, '') AS sector) AS company)"""

_STATUS = f"""
    CASE WHEN series IS NULL AND profile IS NULL THEN 'unreadable'
         WHEN coalesce(series.refusal, profile.refusal) IS NOT NULL THEN coalesce(series.refusal, profile.refusal)
         WHEN kind = 'stray' THEN 'ignored'
         WHEN kind = 'company' THEN profile.status
         WHEN {_HAS_UNQUOTED_NUMBER} THEN 'malformed'
         ELSE {entries_status()}
    END"""


def screen_quote_files(files: DataFrame) -> DataFrame:
    """Parse and validate quote files, adding `kind`, `status`, `entries` (price bars) and `company` (metadata).

    `kind` is derived from the path: "prices", "company" or "stray" (unrecognized). `status` is the first match among
    "unreadable", an API error ("quota", "rate_limit", "invalid_request"), "ignored" for unrecognized files,
    "missing_symbol", "malformed", "empty" and "ok".
    """
    parsed_files = files.selectExpr("*", f"{FILE_KIND_SQL} AS kind")
    parsed_files = with_column_no_pushdown(
        parsed_files,
        "series",
        f"IF(kind = 'prices', {parse_body(PRICE_SCHEMA, _PRICE_FILE)}, NULL)",
    )
    # Any JSON object fits the company schema, so this also distinguishes malformed price files from unreadable ones.
    profile_sql = (
        f"IF(series IS NULL, {parse_body(COMPANY_SCHEMA, _COMPANY_FILE)}, NULL)"
    )
    parsed_files = with_column_no_pushdown(parsed_files, "profile", profile_sql)
    typed_files = parsed_files.selectExpr(
        "*",
        "series.bars AS entries",
        "IF(kind = 'company', profile.company, NULL) AS company",
    )
    return with_status(typed_files, _STATUS).drop("series", "profile")


def extract_bars(validated_files: DataFrame) -> DataFrame:
    """Explode valid price files into one row per bar, using the requested symbol."""
    return explode_entries(validated_files, "symbol").drop("position")


def extract_companies(validated_files: DataFrame) -> DataFrame:
    """Return one row per valid company file, using the symbol from the response body."""
    return validated_files.where("kind = 'company' AND status = 'ok'").select(
        "file_id", "fetched_at", "company.*"
    )
