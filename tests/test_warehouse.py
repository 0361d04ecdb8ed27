"""Tests for warehouse tables and merges: written rows, partition rewrites and atomicity on failure."""

from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    bar,
    day,
    make_df,
    collect_sorted_rows,
    run_sql,
)
from tickerloom.analytics.trend import compute_max_drawdowns
from tickerloom.jobs.catalog import publish_bucketed_prices, publish_to_catalog
from tickerloom.jobs.maintenance import maintain, warehouse_maintenance
from tickerloom.plans.crosscheck import CALENDAR_SQL
from tickerloom.sources.tables import read_table
from tickerloom.warehouse.merge import MergeMode, append, insert_new_rows, merge, upsert
from tickerloom.warehouse.schema import DIM_METADATA, NEWS_SENTIMENT, STOCK_PRICES
from tickerloom.warehouse.store import Warehouse
from tickerloom.warehouse.table import ConcurrentWriteError, Table

JANUARY = bar("A", 0, 1.0)
FEBRUARY = bar("A", 30, None)
MARCH = bar("A", 60, 3.0)


@pytest.fixture
def bars(spark):
    return lambda *rows: make_df(spark, rows, "stock_prices")


@pytest.fixture
def prices(warehouse, bars):
    table = warehouse.table(STOCK_PRICES)
    table.overwrite(bars(JANUARY, FEBRUARY), compact=True)
    return table


def test_missing_or_empty_table_reads_as_empty_df_with_schema(spark, warehouse, bars):
    missing_table_df = warehouse.read(STOCK_PRICES)
    warehouse.create(STOCK_PRICES)
    for df in (
        missing_table_df,
        warehouse.read(STOCK_PRICES),
        read_table(spark, warehouse.location, "stock_prices"),
    ):
        assert df.dtypes == bars().dtypes and df.isEmpty()


def test_create_preserves_existing_rows(prices):
    prices.create()
    assert_same_rows(prices.read(), [JANUARY, FEBRUARY])


@pytest.mark.parametrize(
    "mode, february, action",
    [
        (MergeMode.STORED_WINS, FEBRUARY, "kept"),
        (MergeMode.INCOMING_WINS, bar("A", 30, 2.0), "replaced"),
    ],
)
def test_merge_resolves_conflicts_by_mode_and_is_idempotent(
    prices, bars, mode, february, action
):
    batch = bars(bar("A", 30, 2.0), MARCH)
    expected = [(*JANUARY, "kept"), (*february, action), (*MARCH, "inserted")]
    assert_same_rows(merge(prices, batch, mode).with_action(), expected)
    merge(prices, batch, mode)
    assert_same_rows(prices.read(), [JANUARY, february, MARCH])


def test_upsert_rewrites_only_partitions_with_replaced_rows(prices, bars):
    folders_before = set(prices.version().folders)
    upsert(prices, bars(bar("B", 0, 9.0), bar("A", 30, 2.0)))
    assert [
        folder.period for folder in folders_before - set(prices.version().folders)
    ] == ["2021-02-01"]


def test_noop_merge_does_not_publish_new_version(prices, bars):
    version_before = prices.version()
    insert_new_rows(prices, bars(JANUARY))
    upsert(prices, bars())
    assert prices.version() == version_before


def test_upsert_replaces_rows_across_partitions_when_key_excludes_date(
    spark, warehouse
):
    def news_row(day_offset, url="u"):
        return ("A", day(day_offset), "headline", 0.0, None, url)

    news = warehouse.table(NEWS_SENTIMENT)
    news.overwrite(
        make_df(
            spark,
            [news_row(0), news_row(0), news_row(30), news_row(0, "other")],
            "news_sentiment",
        )
    )
    upsert(news, make_df(spark, [news_row(60), news_row(60)], "news_sentiment"))
    assert_same_rows(news.read(), [news_row(60), news_row(60), news_row(0, "other")])


def test_failed_write_leaves_table_unchanged(prices, bars):
    failing_df = bars(MARCH, bar("B", 0, 1.0)).withColumn(
        "volume", F.expr("IF(symbol = 'B', raise_error('stop'), 1)")
    )
    with pytest.raises(PySparkException):
        prices.overwrite(failing_df)
    assert_same_rows(prices.read(), [JANUARY, FEBRUARY])


def test_reads_are_snapshot_isolated_and_stale_writes_are_rejected(prices, bars):
    stale_version = prices.version()
    snapshot_df = prices.read()
    prices.overwrite(bars(MARCH))
    with pytest.raises(ConcurrentWriteError):
        append(prices, bars(MARCH), stale_version)
    assert_same_rows(snapshot_df, [JANUARY, FEBRUARY])
    assert_same_rows(prices.read(), [MARCH])


def test_compaction_rewrites_only_fragmented_partitions(warehouse, prices, bars):
    insert_new_rows(prices, bars(bar("B", 31, 1.0)))
    january_folder, *february_folders = prices.version().folders
    prices.compact()
    assert (
        january_folder in prices.version().folders
        and len(prices.version().folders) == 2
    )
    assert warehouse.superseded() == sorted(map(prices.path_of, february_folders))
    assert_same_rows(prices.read(), [JANUARY, FEBRUARY, bar("B", 31, 1.0)])


def test_compaction_distributes_duplicate_rows_across_tasks(
    spark, warehouse, many_tasks
):
    news_columns = dict(
        zip(
            NEWS_SENTIMENT.columns,
            map(F.lit, ("A", day(0), "headline", 0.0, None, "url")),
        )
    )
    stored = warehouse.table(NEWS_SENTIMENT).overwrite(
        spark.range(0, 800, 1, 8).withColumns(news_columns), compact=True
    )
    assert stored.count() == 800 and len(stored.inputFiles()) >= 4


def test_very_old_dates_get_separate_partitions(prices, bars):
    old_bars = [bar("A", -30_000 + 400 * i, 1.0) for i in range(20)]
    prices.overwrite(bars(*old_bars))
    assert len(prices.version().folders) == 20
    assert [
        folder.period
        for folder in upsert(prices, bars(bar("A", -30_000, 2.0))).replaced
    ] == ["1938-11-01"]
    assert_same_rows(prices.read(), [bar("A", -30_000, 2.0), *old_bars[1:]])


def test_latest_version_is_resolved_after_many_commits(prices):
    for expected_number in range(2, 40):
        version = prices.version()
        prices.publish(version, version.folders[::-1])
        assert prices.version().number == expected_number


def test_small_writes_are_compacted_without_rewriting_base_data(
    prices, bars, monkeypatch
):
    monkeypatch.setattr("tickerloom.warehouse.table.MAX_LOOSE_FOLDERS", 2)
    base_folders = prices.version().folders
    new_rows = [bar("B", i, 1.0) for i in range(3)]
    for row in new_rows:
        insert_new_rows(prices, bars(row))
    assert prices.version().folders[:-1] == base_folders
    assert_same_rows(prices.read(), [JANUARY, FEBRUARY, *new_rows])


@pytest.mark.parametrize(
    "spec, order", [(STOCK_PRICES, ["date", "symbol"]), (DIM_METADATA, ["symbol"])]
)
def test_compaction_sorts_each_file_and_preserves_rows(spark, odd_dir, spec, order):
    table = Warehouse.scratch(spark, odd_dir, spec).table(spec)
    table.compact()
    assert_same_rows(table.read(), read_table(spark, odd_dir, spec.name))
    for file in table.read().inputFiles():
        stored = pq.ParquetFile(urlparse(file).path).read(order)
        assert stored == stored.sort_by([(name, "ascending") for name in order])


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir", "empty_dir"])
def test_statistics_are_exact_except_for_distinct_counts(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    statistics = collect_sorted_rows(warehouse_maintenance(spark, data_dir))
    assert len(statistics) == 17
    date_cte = (
        f"WITH dim_date AS (SELECT DISTINCT date, {CALENDAR_SQL} FROM stock_prices)"
    )
    for table, column, *actual in statistics:
        counts = f"count(*), count(*) - count({column}), count(DISTINCT {column})"
        [(num_rows, num_nulls, num_distinct)] = collect_sorted_rows(
            run_sql(data_dir, f"{date_cte} SELECT {counts} FROM {table}")
        )
        assert actual == [num_rows, num_nulls, pytest.approx(num_distinct, rel=0.06)]


def test_statistics_update_after_merge_without_reading_unchanged_partitions(
    warehouse, prices, bars
):
    maintain(warehouse, [STOCK_PRICES])
    january_folder = prices.version().folders[0]
    upsert(prices, bars(bar("A", 30, 1.0), MARCH))
    with mock.patch.object(
        Table, "read", autospec=True, side_effect=Table.read
    ) as read_spy:
        statistics = maintain(warehouse, [STOCK_PRICES])
    assert january_folder.path not in str(read_spy.call_args_list)
    assert_same_rows(
        statistics.where("column_name = 'close_price'"),
        [("stock_prices", "close_price", 3, 0, 2)],
    )


def test_republishing_updates_catalog_data_and_statistics(
    spark, warehouse, prices, bars
):
    publish_to_catalog(warehouse, "market", [STOCK_PRICES])
    prices.overwrite(bars(bar("B", 30, 2.0), FEBRUARY, MARCH))
    publish_to_catalog(warehouse, "market", [STOCK_PRICES])
    assert_same_rows(spark.table("market.stock_prices").drop("period"), prices.read())
    assert (
        dict(spark.sql("DESCRIBE EXTENDED market.stock_prices close_price").collect())[
            "num_nulls"
        ]
        == "1"
    )


def test_bucketed_prices_avoid_shuffle(warehouse, prices, capsys):
    previous_files = publish_bucketed_prices(
        warehouse, "market", buckets=2
    ).inputFiles()
    drawdowns = compute_max_drawdowns(
        publish_bucketed_prices(warehouse, "market", buckets=4)
    )
    drawdowns.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert_same_rows(drawdowns, compute_max_drawdowns(prices.read()))
    assert all(Path(urlparse(file).path).exists() for file in previous_files)
