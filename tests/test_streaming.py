"""Tests that streams produce the same final tables regardless of input order, batch boundaries and restarts."""

import os
import random
from itertools import count

import pyarrow.parquet as pq
import pytest

from tests.odd_tables import generate_edge_case_rows
from tests.stops import stopping_at
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    bar,
    day,
    make_timestamp,
    make_price_body,
    run_sql,
)
from tickerloom.cli import follow
from tickerloom.jobs.crosscheck import PAYLOAD_SCREENING_SQL
from tickerloom.sources.tables import SCHEMAS
from tickerloom.streaming import crosscheck
from tickerloom.streaming.feed_health import FEED_HEALTH
from tickerloom.streaming.indicators import INDICATOR_REVISIONS, latest_indicators
from tickerloom.streaming.late_bars import LATE_LINES, classify_lines
from tickerloom.streaming.news_prices import MATCHED_ARTICLES
from tickerloom.streaming.price_files import BAR_SOURCES, read_prices_with_source
from tickerloom.streaming.sector_volume import LIVE_SECTOR_VOLUME
from tickerloom.streaming.sentiment import SLIDING_SENTIMENT
from tickerloom.warehouse.schema import DIM_METADATA, STOCK_PRICES
from tickerloom.warehouse.store import Warehouse

ROWS = generate_edge_case_rows()
STAGING_TABLE = "staging_stock_prices"


@pytest.fixture
def warehouse(spark, odd_dir):
    return Warehouse.scratch(spark, odd_dir, STOCK_PRICES, DIM_METADATA)


@pytest.fixture
def deliver(warehouse, tmp_path):
    """Return a function that appends rows to source tables, then restarts a stream and processes all available data."""
    file_counter = count()

    def write_and_process(stream: str, **tables: list[tuple]) -> None:
        for name, rows in tables.items():
            folder = tmp_path / f"{name}.parquet"
            folder.mkdir(exist_ok=True)
            pq.write_table(
                make_arrow_table(rows, SCHEMAS[name]),
                folder / f"{next(file_counter)}.parquet",
            )
        follow(warehouse, stream, str(tmp_path))

    return write_and_process


def split_into_thirds(rows: list[tuple]) -> list[list[tuple]]:
    batch_size = len(rows) // 3
    return [
        rows[:batch_size],
        rows[batch_size : 2 * batch_size],
        rows[2 * batch_size :],
    ]


def deliver_out_of_order(
    deliver, stream: str, tables: list[str], failing_table: str
) -> None:
    """Deliver shuffled rows in three batches, interrupting the second before it writes `failing_table`."""
    batches = {
        name: split_into_thirds(random.Random(1).sample(ROWS[name], len(ROWS[name])))
        for name in tables
    }
    first, second, third = (
        {name: batches[name][i] for name in tables} for i in range(3)
    )
    deliver(stream, **first)
    with stopping_at(failing_table):
        deliver(stream, **second)
    deliver(stream, **third)


def test_redelivered_bars_do_not_rewrite_partitions(warehouse, deliver):
    def make_file_rows(file_id, days):
        return [
            (
                file_id,
                "NEW",
                "NEW/NEW_2021-04-01.json",
                make_timestamp(file_id),
                make_price_body(dict.fromkeys(days, 1.0)),
            )
        ]

    deliver("price-files", quote_files=make_file_rows(1, range(100)))
    folders_before = {
        spec.name: set(warehouse.table(spec).version().folders)
        for spec in (STOCK_PRICES, BAR_SOURCES)
    }
    deliver("price-files", quote_files=make_file_rows(2, range(1, 101)))
    for spec in (STOCK_PRICES, BAR_SOURCES):
        assert folders_before[spec.name] < set(warehouse.table(spec).version().folders)
    counts_by_file = (
        read_prices_with_source(warehouse)
        .where("symbol = 'NEW'")
        .groupBy("file_id")
        .count()
    )
    assert_same_rows(counts_by_file, [(1, 1), (2, 100)])


def test_price_files_stream_ingests_raw_json(warehouse, deliver, tmp_path):
    folder = tmp_path / "quote_files" / "RAW"
    folder.mkdir(parents=True)
    month = 30 * 86400
    for name, mtime, closes in [
        ("2021-04-02", 9 * month, {0: 2.0}),
        ("2021-03-01", 8 * month, {0: 1.0, 1: 1.0}),
    ]:
        (folder / f"RAW_{name}.json").write_text(make_price_body(closes))
        os.utime(folder / f"RAW_{name}.json", (mtime, mtime))
        deliver("price-files")
    assert_same_rows(
        warehouse.read(STOCK_PRICES).where("symbol = 'RAW'"),
        [bar("RAW", 0, 2.0), bar("RAW", 1, 1.0)],
    )


@pytest.mark.parametrize(
    "in_order, stop",
    [
        (True, "marked_lines"),
        (True, "stock_prices"),
        (True, "symbol_marks"),
        (False, "stock_prices"),
    ],
)
def test_late_bars_are_independent_of_batch_boundaries_and_redelivery(
    warehouse, deliver, odd_dir, in_order, stop
):
    lines = random.Random(1).sample(ROWS[STAGING_TABLE], len(ROWS[STAGING_TABLE]))
    first, second, third = split_into_thirds(
        sorted(lines, key=lambda line: line[1]) if in_order else lines
    )
    assert first[-1][1] == second[0][1] or not in_order
    deliver("late-bars", **{STAGING_TABLE: first})
    with stopping_at(stop):
        deliver("late-bars", **{STAGING_TABLE: second})
    deliver("late-bars", **{STAGING_TABLE: third + first[::3]})

    status_sql = crosscheck.STREAM_LATE_BARS_SQL
    assert_matches_sql(classify_lines(warehouse), odd_dir, status_sql)
    from_clause = f"FROM (SELECT DISTINCT * FROM {STAGING_TABLE}) JOIN (SELECT line_id, status FROM ({status_sql})) USING (line_id)"
    late_sql = f"SELECT * EXCLUDE (status) {from_clause} WHERE status = 'late'"
    loaded_sql = f"SELECT * EXCLUDE (line_id, staged_at, status) {from_clause} WHERE status = 'loaded'"
    assert_same_rows(warehouse.read(LATE_LINES), run_sql(odd_dir, late_sql))
    assert_same_rows(
        warehouse.read(STOCK_PRICES),
        run_sql(odd_dir, f"FROM stock_prices UNION ALL {loaded_sql}"),
    )


def test_lower_line_id_in_later_batch_replaces_bar(warehouse, deliver):
    deliver(
        "late-bars", **{STAGING_TABLE: [(2, make_timestamp(0), *bar("NEW", 0, 2.0))]}
    )
    deliver(
        "late-bars", **{STAGING_TABLE: [(1, make_timestamp(0), *bar("NEW", 0, 1.0))]}
    )
    assert_same_rows(
        classify_lines(warehouse).select("line_id", "status"),
        [(1, "loaded"), (2, "duplicate")],
    )
    assert_same_rows(
        warehouse.read(STOCK_PRICES).where("symbol = 'NEW'"), [bar("NEW", 0, 1.0)]
    )


def test_out_of_order_line_reclassifies_loaded_line_as_late(warehouse, deliver):
    deliver(
        "late-bars", **{STAGING_TABLE: [(1, make_timestamp(5), *bar("NEW", 0, 1.0))]}
    )
    deliver(
        "late-bars", **{STAGING_TABLE: [(2, make_timestamp(0), *bar("NEW", 1, 2.0))]}
    )
    assert_same_rows(
        classify_lines(warehouse).select("mark", "status"),
        [(day(1), "late"), (None, "loaded")],
    )
    assert_same_rows(
        warehouse.read(STOCK_PRICES).where("symbol = 'NEW'"), [bar("NEW", 1, 2.0)]
    )


def test_indicators_match_reference_sql(warehouse, deliver, odd_dir, monkeypatch):
    monkeypatch.setattr("tickerloom.warehouse.merge.MAX_REVISION_FOLDERS", 2)
    deliver_out_of_order(deliver, "indicators", [STAGING_TABLE], "latest_indicators")
    assert_matches_sql(
        latest_indicators(warehouse), odd_dir, crosscheck.STREAM_ROLLING_INDICATORS_SQL
    )
    assert (
        warehouse.read(INDICATOR_REVISIONS)
        .selectExpr("max(size(recent_bars))")
        .first()[0]
        == 22
    )


@pytest.mark.parametrize("stop", ["sector_volume_lines", "live_sector_volume"])
def test_sector_volume_matches_reference_sql(warehouse, deliver, odd_dir, stop):
    deliver_out_of_order(deliver, "sector-volume", [STAGING_TABLE], stop)
    assert_matches_sql(
        warehouse.read(LIVE_SECTOR_VOLUME), odd_dir, crosscheck.STREAM_SECTOR_VOLUME_SQL
    )


@pytest.mark.parametrize("stop", ["counted_headlines", "sliding_sentiment"])
def test_sentiment_matches_reference_sql(warehouse, deliver, odd_dir, stop):
    deliver_out_of_order(deliver, "sentiment", ["news_sentiment"], stop)
    deliver(
        "sentiment",
        news_sentiment=[
            row for row in ROWS["news_sentiment"] if str(row[1]) == "2021-02-01"
        ],
    )
    assert_matches_sql(
        warehouse.read(SLIDING_SENTIMENT), odd_dir, crosscheck.STREAM_NEWS_SENTIMENT_SQL
    )


@pytest.mark.parametrize("stop", ["news_price_lines", "matched_articles"])
def test_news_price_join_matches_reference_sql(warehouse, deliver, odd_dir, stop):
    deliver_out_of_order(deliver, "news-prices", ["news_files", STAGING_TABLE], stop)
    assert_matches_sql(
        warehouse.read(MATCHED_ARTICLES), odd_dir, crosscheck.STREAM_NEWS_PRICE_JOIN_SQL
    )


@pytest.mark.parametrize(
    "early, late", [("news_files", STAGING_TABLE), (STAGING_TABLE, "news_files")]
)
def test_news_price_join_is_independent_of_arrival_order(
    warehouse, deliver, odd_dir, early, late
):
    deliver("news-prices", **{early: ROWS[early], late: []})
    deliver("news-prices", **{late: ROWS[late]})
    matched = warehouse.read(MATCHED_ARTICLES)
    assert_matches_sql(matched, odd_dir, crosscheck.STREAM_NEWS_PRICE_JOIN_SQL)
    assert not matched.where("trade_date IS NOT NULL").isEmpty()


def test_feed_health_matches_reference_sql(warehouse, deliver, odd_dir):
    feeds = ["quote_files", "filing_files", "macro_files", "news_files"]
    deliver_out_of_order(deliver, "feed-health", feeds, "feed_health")
    assert_matches_sql(
        warehouse.read(FEED_HEALTH), odd_dir, crosscheck.STREAM_FEED_HEALTH_SQL
    )
