"""Tests for incremental refresh: models reflect every source change, and only changed data is read and written."""

import pytest

from tests.stops import read_warehouse_contents
from tests.support import (
    assert_same_rows,
    bar,
    day,
    make_df,
    history,
    make_timestamp,
    make_price_body,
    run_sql,
    write_tables,
)
from tickerloom.jobs.build import build_models
from tickerloom.jobs.catalog import compute_catalog_statistics, publish_to_catalog
from tickerloom.jobs.nightly import run_nightly
from tickerloom.jobs.performance import extend_performance
from tickerloom.jobs.prices import load_daily_prices, reprocess_prices
from tickerloom.jobs.progress import get_high_water_marks, price_progress
from tickerloom.jobs.refresh import refresh
from tickerloom.jobs.setup import set_up
from tickerloom.plans.crosscheck import MODEL_SQL
from tickerloom.plans.models import DAILY_PERFORMANCE, MODEL_TABLES
from tickerloom.warehouse.merge import append, insert_new_rows, upsert, delete_rows
from tickerloom.warehouse.schema import (
    DIM_METADATA,
    FUNDAMENTALS,
    HISTORY_TABLES,
    MACROS,
    NEWS_SENTIMENT,
    STOCK_PRICES,
)

# Eighteen months of data ending on day 10. A has a gap on day 5, and GONE was delisted after its first two months.
TABLES = dict(
    stock_prices=[
        *(
            bar(symbol, n, 50.0 + n % 7)
            for symbol in "AB"
            for n in range(-520, 11)
            if (symbol, n) != ("A", 5)
        ),
        *history("GONE", range(1, 61), start=-520),
    ],
    dim_metadata=[("A", "Alpha", "ENERGY"), ("B", "Beta", "ENERGY")],
    fundamentals=[
        ("A", day(-n), "10-K", "revenue", 900.0 - n, "USD", None)
        for n in (10, 375, 740)
    ],
    macros=[("UNRATE", day(-200), 5.0)],
    news_sentiment=[
        (symbol, day(n), "news", 0.5, None, f"url{n}")
        for symbol in "AB"
        for n in (-300, 4, 10)
    ],
)


def story(symbol, day_offset):
    return (symbol, day(day_offset), "news", -0.25, None, f"later{day_offset}")


def landing(folder, closes, sector="ENERGY"):
    files = [
        ("A/A_2021-04-01.json", make_price_body(closes)),
        (
            "A/A_metadata.json",
            f'{{"Symbol": "A", "Name": "Alpha", "Sector": "{sector}"}}',
        ),
    ]
    return write_tables(
        folder,
        quote_files=[
            (n, "A", path, make_timestamp(0), body)
            for n, (path, body) in enumerate(files)
        ],
    )


@pytest.fixture
def loaded(warehouse, tmp_path):
    set_up(warehouse, write_tables(tmp_path / "history", **TABLES))
    return warehouse


@pytest.fixture
def assert_current(warehouse, tmp_path_factory):
    """Return a function that checks stored models against reference SQL run on the current source tables."""

    def assert_models_match_sql(*specs):
        stored = read_warehouse_contents(warehouse)
        snapshot_dir = write_tables(
            tmp_path_factory.mktemp("now"),
            **{spec.name: stored[spec.name] for spec in HISTORY_TABLES},
        )
        for spec in specs or MODEL_TABLES:
            assert_same_rows(
                stored[spec.name],
                run_sql(snapshot_dir, MODEL_SQL[spec.name]).select(list(spec.columns)),
            )

    return assert_models_match_sql


def corrupt_old_partitions(tmp_path):
    """Corrupt every Parquet file in partitions before 2021, and return a function that restores them."""
    originals = {
        file: file.read_bytes()
        for file in (tmp_path / "warehouse").glob(
            "*/data/*/period=20[12][09]*/*.parquet"
        )
    }
    for file, content in originals.items():
        file.write_bytes(bytes(len(content)))
    return lambda: [file.write_bytes(content) for file, content in originals.items()]


def test_incremental_builds_match_full_rebuild_after_inserts_updates_and_deletes(
    spark, loaded, tmp_path, assert_current
):
    run_nightly(loaded, landing(tmp_path / "first", {11: 60.0}))
    second_landing_dir = landing(
        tmp_path / "second", {5: 40.0, 11: 60.0, 12: 61.0}, sector="UTILITIES"
    )
    run_nightly(loaded, second_landing_dir)
    assert_current()

    reprocess_prices(loaded, second_landing_dir)
    changes = {
        STOCK_PRICES.name: [
            bar("B", -520, 9.0),
            bar("B", -299, None),
            bar("GONE", 40, 2.0),
            bar("NEW", 3, 1.0),
        ],
        FUNDAMENTALS.name: [("A", day(-375), "10-K", "revenue", 100.0, "USD", None)],
        MACROS.name: [("UNRATE", day(-200), 6.0), ("FEDFUNDS", day(-900), 1.0)],
        NEWS_SENTIMENT.name: [story("A", -300), story("UNLISTED", 0)],
        DIM_METADATA.name: [("NEW", "New", None)],
    }
    for spec in HISTORY_TABLES:
        upsert(loaded.table(spec), make_df(spark, changes[spec.name], spec.name))
    build_models(loaded)
    assert_current()

    bars_to_delete = [bar("A", 11, 60.0), bar("GONE", 40, 2.0), bar("NEW", 3, 1.0)]
    delete_rows(
        loaded.table(STOCK_PRICES), make_df(spark, bars_to_delete, "stock_prices")
    )
    build_models(loaded)
    assert_current()
    assert_same_rows(
        get_high_water_marks(loaded),
        [("A", day(12)), ("B", day(10)), ("GONE", day(-461))],
    )


def test_incremental_daily_load_skips_old_partitions(
    spark, loaded, tmp_path, assert_current
):
    load_daily_prices(loaded, landing(tmp_path / "first", {11: 60.0}))
    build_models(loaded)
    restore = corrupt_old_partitions(tmp_path)
    load_daily_prices(loaded, landing(tmp_path / "second", {11: 60.0, 12: 61.0}))
    news_df = make_df(spark, [story("A", 12), story("GONE", 12)], "news_sentiment")
    append(
        loaded.table(NEWS_SENTIMENT), news_df, loaded.table(NEWS_SENTIMENT).version()
    )
    build_models(loaded)
    restore()
    assert_current()


def test_extend_performance_skips_old_partitions(
    spark, loaded, tmp_path, assert_current
):
    extend_performance(loaded)
    price_progress(loaded)
    restore = corrupt_old_partitions(tmp_path)
    insert_new_rows(
        loaded.table(STOCK_PRICES),
        make_df(spark, [bar("A", 11, 9.0), bar("NEW", 11, 1.0)], "stock_prices"),
    )
    assert extend_performance(loaded).loaded().count() == 2
    restore()
    assert_current(DAILY_PERFORMANCE)


def test_refresh_is_noop_without_new_input_and_catalog_tables_stay_current(
    spark, loaded, tmp_path
):
    refresh(loaded)
    files_before = set((tmp_path / "warehouse").rglob("*.parquet"))
    refresh(loaded)
    assert set((tmp_path / "warehouse").rglob("*.parquet")) == files_before

    upsert(
        loaded.table(STOCK_PRICES),
        make_df(spark, TABLES["stock_prices"][:1], "stock_prices"),
    )
    versions = [loaded.table(spec).version() for spec in MODEL_TABLES]
    refresh(loaded)
    assert [loaded.table(spec).version() for spec in MODEL_TABLES] == versions

    insert_new_rows(
        loaded.table(STOCK_PRICES), make_df(spark, [bar("A", 11, 9.0)], "stock_prices")
    )
    expected_count = len(TABLES["stock_prices"]) + 1
    assert (
        spark.table("stock_prices").count()
        == spark.table("stg_stock_prices").count()
        == expected_count
    )
    extend_performance(loaded)
    assert spark.table(DAILY_PERFORMANCE.name).count() == expected_count
    publish_to_catalog(loaded, "refreshed")
    assert spark.table(f"refreshed.{DAILY_PERFORMANCE.name}").count() == expected_count


def test_catalog_queries_are_planned_with_statistics(spark, loaded, configure, capsys):
    configure({"spark.sql.cbo.enabled": "true"})
    compute_catalog_statistics(loaded, [STOCK_PRICES])
    spark.table("stock_prices").explain("cost")
    assert "rowCount=1.12E+3" in capsys.readouterr().out
