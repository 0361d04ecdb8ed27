"""Tests for validating and flattening downloaded files. All malformed files and lines are synthetic."""

import os
from datetime import date, datetime

import pytest

from tests import odd_tables
from tests.odd_tables import VALID_BAR, VALID_FACT, make_filing_body, series
from tests.support import (
    assert_same_rows,
    day,
    make_df,
    make_timestamp,
    make_price_body,
)
from tickerloom.jobs.screening import flatten_price_files
from tickerloom.sources.filings import (
    extract_facts,
    deduplicate_facts,
    screen_filing_files,
)
from tickerloom.sources.json_lines import (
    truncate_strings,
    read_json_lines,
    stage_json_lines,
)
from tickerloom.sources.landing import (
    FILINGS,
    MACRO,
    QUOTES,
    get_latest_valid_files,
    read_feed,
)
from tickerloom.sources.news import screen_news_files
from tickerloom.sources.quotes import screen_quote_files
from tickerloom.sources.registry import read_registry
from tickerloom.sources.tables import SCHEMAS, read_table, stream_table


def make_files_df(spark, bodies, path="A/A_2021-04-01.json"):
    return make_df(
        spark,
        [
            (file_id, "A", path, make_timestamp(0), body)
            for file_id, body in enumerate(bodies)
        ],
        "quote_files",
    )


@pytest.mark.parametrize(
    "screen, path, bodies_by_status",
    [
        (screen_quote_files, "A/A_2021-04-01.json", odd_tables.PRICE_BODIES),
        (screen_quote_files, "A/A_metadata.json", odd_tables.COMPANY_BODIES),
        (
            screen_quote_files,
            "A/A_2021-04-01.json\n",
            {"ignored": ["{}"], "quota": ['{"Information": 1}']},
        ),
        (screen_filing_files, "any", odd_tables.FILING_BODIES),
        (screen_news_files, "any", odd_tables.NEWS_BODIES),
        (
            screen_news_files,
            "any",
            {
                "unreadable": [
                    '{"a": NaN}',
                    '{"a": 1,}',
                    '{"a": 01}',
                    '{"a": "\t"}',
                    "{} // c",
                ]
            },
        ),
    ],
)
def test_validation_assigns_status_and_retains_only_rejected_bodies(
    spark, screen, path, bodies_by_status
):
    cases = [
        (status, body) for status, bodies in bodies_by_status.items() for body in bodies
    ]
    validated_df = screen(make_files_df(spark, [body for _, body in cases], path))
    expected = [
        (n, status, None if status in ("ok", "empty") else body)
        for n, (status, body) in enumerate(cases)
    ]
    assert_same_rows(validated_df.select("file_id", "status", "body"), expected)


def test_bars_are_typed_and_include_iso_calendar_attributes(spark):
    bars = flatten_price_files(make_files_df(spark, [series(VALID_BAR, "2027-01-01")]))
    ohlcv = (1.5, 2.0, -1.0, 1.75, 3_000_000_000)
    assert_same_rows(
        bars,
        [
            (0, "A", date(2021, 3, 31), *ohlcv, 31, 3, 2021, 1, 2, 13),
            (0, "A", date(2027, 1, 1), *ohlcv, 1, 1, 2027, 1, 4, 53),
        ],
    )


def test_falls_back_to_older_file_only_if_newer_files_are_invalid(spark):
    valid_body = series(VALID_BAR)
    versions = {
        "A": [valid_body, valid_body],
        "B": [valid_body, valid_body, "{}", None],
        "C": ["{}"],
    }
    files = [
        (symbol, "x_2021-04-01.json", make_timestamp(0), body)
        for symbol in versions
        for body in versions[symbol]
    ]
    files_df = make_df(
        spark, [(file_id, *file) for file_id, file in enumerate(files)], "quote_files"
    )
    latest_valid_df = get_latest_valid_files(
        files_df, "symbol", screen_quote_files, "status = 'ok'"
    )
    assert_same_rows(latest_valid_df.select("symbol", "file_id"), [("A", 1), ("B", 3)])


def test_deduplicate_facts_keeps_latest_filed_date_with_nulls_last(spark):
    amended = {**VALID_FACT, "val": 4, "filed": "2021-03-01"}
    undated = {**VALID_FACT, "val": 9, "filed": None}
    facts_df = deduplicate_facts(
        extract_facts(
            screen_filing_files(
                make_files_df(spark, [make_filing_body(amended, undated)])
            )
        )
    )
    assert_same_rows(
        facts_df,
        [("A", date(2020, 12, 31), "10-K", "revenue", 4.0, "USD", date(2021, 3, 1))],
    )


@pytest.mark.parametrize(
    "feed, path, subject",
    [
        (QUOTES, "BRK.B/BRK.B_2021-04-01.json", "BRK.B"),
        (QUOTES, "A_B/A_B_metadata.json", "A_B"),
        (FILINGS, "A/A_fundamentals_2021-04-01.json", "A"),
        (MACRO, "macro/T10Y2Y_2021-04-01.json", "T10Y2Y"),
    ],
)
def test_raw_file_directory_is_read_with_archive_schema(
    spark, tmp_path, configure, feed, path, subject
):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    file = tmp_path / feed.table / path
    body = make_price_body({0: 1.0}).replace(",", ",\n")
    file.parent.mkdir(parents=True)
    file.write_text(body)
    os.utime(file, (86400, 86400))
    files_df = read_feed(spark, str(tmp_path), feed, [subject])
    assert files_df.dtypes == make_df(spark, [], feed.table).dtypes
    assert_same_rows(
        files_df.drop("file_id"), [(subject, path, datetime(1970, 1, 2), body)]
    )


@pytest.mark.parametrize("table", ["news_sentiment", "staging_stock_prices"])
def test_json_lines_round_trip_exactly(spark, odd_dir, table):
    df = read_table(spark, odd_dir, table)
    assert_same_rows(
        read_json_lines(spark, stage_json_lines(df), SCHEMAS[table], ["symbol"]), df
    )


def test_json_lines_fields_are_resolved_by_name(spark, tmp_path):
    (tmp_path / "lines.json").write_text(
        '{"value": 1, "other": 2, "date": "2021-01-04", "series_id": "X"}\n\n'
    )
    assert_same_rows(
        read_json_lines(spark, str(tmp_path), SCHEMAS["macros"], ["date"]),
        [("X", day(0), 1.0)],
    )


def test_read_registry_accepts_published_json_format(spark, tmp_path):
    (tmp_path / "ticker_registry.json").write_text(
        '{"0": {"cik_str": 42, "ticker": "acme"},\n"10": {"title": "X"}}'
    )
    assert_same_rows(
        read_registry(spark, str(tmp_path)),
        [(0, "acme", 42, None), (10, None, None, "X")],
    )


def test_strings_are_truncated_by_code_points(spark):
    df = make_df(spark, [("📈📈",), ("📈📈📈",), (None,)], "text string")
    assert_same_rows(
        truncate_strings(df, {"text": 2}),
        [("📈📈", False), ("📈📈", True), (None, False)],
    )


def test_stream_table_raises_on_missing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        stream_table(spark, str(tmp_path), "quote_files")
