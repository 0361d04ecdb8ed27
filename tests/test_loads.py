"""Tests for the load jobs: idempotency, failure recovery, options and rejected records."""

from functools import partial
from unittest import mock

import pytest

from tests.stops import stopping_at
from tests.support import (
    assert_same_rows,
    bar,
    day,
    make_timestamp,
    make_price_body,
    run_sql,
    write_tables,
)
from tickerloom.jobs import crosscheck
from tickerloom.jobs.bulk import AUDITED_NEWS, bulk_load, load_staged_prices
from tickerloom.jobs.news import REJECTED_ARTICLES, load_news
from tickerloom.jobs.prices import reprocess_prices
from tickerloom.jobs.setup import set_up
from tickerloom.operators.polarity import with_polarity
from tickerloom.sources.json_lines import stage_json_lines
from tickerloom.sources.news import screen_news_files
from tickerloom.sources.tables import read_table
from tickerloom.warehouse.merge import MergeMode
from tickerloom.warehouse.schema import (
    CORE_TABLES,
    DIM_METADATA,
    HISTORY_TABLES,
    MACROS,
    STOCK_PRICES,
)
from tickerloom.warehouse.store import Warehouse


def load_scored_news(warehouse, landing_dir, **options):
    return load_news(
        warehouse,
        landing_dir,
        read_table(warehouse.spark, landing_dir, "sentiment_lexicon"),
        **options,
    )


@pytest.fixture
def fresh(spark, odd_dir):
    return partial(Warehouse.scratch, spark, odd_dir, *HISTORY_TABLES)


@pytest.fixture
def two_symbols(tmp_path):
    """Write tables where A has a missing day 1, corrected day 2 and new day 3. B's latest download is rate-limited."""
    files = [
        ("A", "A/A_2021-04-01.json", make_price_body({1: 11.0, 2: 12.0, 3: 13.0})),
        ("A", "A/A_metadata.json", '{"Symbol": "A", "Name": "New name"}'),
        ("B", "B/B_2021-04-01.json", make_price_body({3: 1.0})),
        ("B", "B/B_2021-04-01.json", '{"Note": "slow down"}'),
        ("B", "B/B_metadata.json", '{"Symbol": "B"}'),
    ]
    return write_tables(
        tmp_path / "tables",
        stock_prices=[bar("A", 0, 1.0), bar("A", 2, 2.0)],
        dim_metadata=[("A", "Old name", "ENERGY")],
        quote_files=[
            (n, symbol, path, make_timestamp(n), body)
            for n, (symbol, path, body) in enumerate(files)
        ],
    )


@pytest.mark.parametrize(
    "mode, corrected, name",
    [
        (MergeMode.STORED_WINS, 2.0, "Old name"),
        (MergeMode.INCOMING_WINS, 12.0, "New name"),
    ],
)
def test_backfill_fills_gaps_and_updates_only_in_upsert_mode(
    spark, two_symbols, mode, corrected, name
):
    warehouse = Warehouse.scratch(spark, two_symbols, STOCK_PRICES, DIM_METADATA)
    reprocess_prices(warehouse, two_symbols, symbols=["A"], mode=mode, strict=True)
    expected = [
        bar("A", 0, 1.0),
        bar("A", 1, 11.0),
        bar("A", 2, corrected),
        bar("A", 3, 13.0),
    ]
    assert_same_rows(warehouse.read(STOCK_PRICES), expected)
    assert warehouse.read(DIM_METADATA).first().company_name == name


def test_articles_with_missing_url_or_invalid_time_are_rejected(warehouse, odd_dir):
    load_scored_news(warehouse, odd_dir, symbols=["F0", "F3"])
    rejection_counts = (
        warehouse.read(REJECTED_ARTICLES).groupBy("symbol", "reason").count()
    )
    assert_same_rows(
        rejection_counts, [("F0", "missing_url", 2), ("F3", "invalid_time", 4)]
    )


@pytest.mark.parametrize(
    "mode, statement",
    [
        (MergeMode.INCOMING_WINS, crosscheck.STAGED_PRICE_UPSERT_SQL),
        (MergeMode.STORED_WINS, crosscheck.STAGED_PRICE_INSERT_SQL),
    ],
    ids=["upsert", "insert"],
)
def test_loading_staged_prices_in_batches_matches_single_load(
    spark, fresh, odd_dir, mode, statement
):
    warehouse = fresh()
    staged = read_table(spark, odd_dir, "staging_stock_prices")
    is_early = f"staged_at < TIMESTAMP_NTZ '{make_timestamp(4)}'"
    for batch in (
        staged.where(is_early),
        staged.where(f"NOT {is_early}"),
        staged.where(f"NOT {is_early}"),
    ):
        load_staged_prices(warehouse, batch, mode)
    assert_same_rows(
        warehouse.read(STOCK_PRICES), run_sql(odd_dir, statement).select(range(7))
    )


def test_bulk_load_is_idempotent(spark, warehouse, odd_dir):
    staging_dir = stage_json_lines(read_table(spark, odd_dir, "news_sentiment"))
    for _ in range(2):
        bulk_load(warehouse, AUDITED_NEWS, staging_dir)
    assert_same_rows(
        warehouse.read(AUDITED_NEWS), run_sql(odd_dir, crosscheck.NEWS_BULK_LOAD_SQL)
    )


VALID_LINE = '{"series_id": "X", "date": "2021-01-04", "value": 1}'


# These invalid lines are synthetic test data.
@pytest.mark.parametrize(
    "line",
    [
        VALID_LINE[:-5],
        VALID_LINE * 2,
        VALID_LINE.replace("1}", '"one"}'),
        VALID_LINE.replace("01-04", "02-30"),
        "{}",
        "null",
        f"{VALID_LINE}] junk",
        f"{VALID_LINE},{VALID_LINE}",
        VALID_LINE.replace("01-04", "01-04 junk"),
        VALID_LINE.replace("2021-01-04", "2021"),
        VALID_LINE.replace("1}", "null}"),
        VALID_LINE.replace("1}", "-1e6}"),
    ],
)
def test_single_invalid_line_aborts_bulk_load(fresh, tmp_path, line):
    warehouse = fresh()
    initial_version = warehouse.table(MACROS).version()
    (tmp_path / "lines.json").write_text(f"{VALID_LINE}\n{line}\n")
    with pytest.raises(
        Exception, match="A line (is unreadable|lacks|has a number out of range)"
    ):
        bulk_load(warehouse, MACROS, str(tmp_path))
    assert warehouse.table(MACROS).version() == initial_version


def test_news_is_parsed_once_and_stored_articles_are_not_rescored(fresh, odd_dir):
    warehouse = fresh()
    scored_counts = []
    parsed_counts = []

    def scorer_spy(df, lexicon):
        scored_counts.append(df.count())
        return with_polarity(df, lexicon)

    def screen_spy(files):
        parsed_counts.append(files.count())
        return screen_news_files(files)

    with mock.patch("tickerloom.jobs.news.screen_news_files", screen_spy):
        loaded_counts = [
            load_scored_news(warehouse, odd_dir, scorer=scorer_spy).loaded().count()
            for _ in range(2)
        ]
    assert (
        scored_counts == loaded_counts
        and loaded_counts[0] > 0
        and loaded_counts[1] == parsed_counts[1] == 0
    )


def test_setup_resumes_without_data_loss_or_duplicates(spark, warehouse, odd_dir):
    with stopping_at("macros"):
        set_up(warehouse, odd_dir)
    set_up(warehouse, odd_dir)
    for spec in HISTORY_TABLES:
        assert_same_rows(spark.table(spec.name), read_table(spark, odd_dir, spec.name))
    assert [spark.table(spec.name).columns for spec in CORE_TABLES] == [
        list(spec.columns) for spec in CORE_TABLES
    ]
