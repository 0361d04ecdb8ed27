"""Test that changes are detected and propagated to models without shuffling unchanged rows."""

from unittest import mock

import pytest

from tests.support import assert_same_rows, bar, day, make_df, history, write_tables
from tickerloom.jobs.renewal import ModelRefresh
from tickerloom.jobs.setup import set_up
from tickerloom.operators.joins import apply_bloom_filter
from tickerloom.plans.models import ENRICHED_PRICES, MODELS, build_model_plans
from tickerloom.warehouse.changes import (
    TableChange,
    find_differing_groups,
    differing_rows,
)
from tickerloom.warehouse.merge import upsert
from tickerloom.warehouse.schema import HISTORY_TABLES, NEWS_SENTIMENT, STOCK_PRICES

BARS = [*history("A", range(1, 121)), *history("B", range(1, 121))]


def test_group_diff_compares_values_nulls_and_duplicates_but_ignores_order(spark):
    cases = {
        "reordered": ([(1.0, 2.0), (None, None)], [(None, None), (1.0, 2.0)]),
        "moved null": ([(None, 1.0)], [(1.0, None)]),
        "other pair": ([(1.0, 1.0)] * 2, [(2.0, 2.0)] * 2),
        "repeated": ([(1.0, 1.0)], [(1.0, 1.0)] * 3),
        "swapped": ([(1.0, 2.0), (3.0, 4.0)], [(1.0, 4.0), (3.0, 2.0)]),
        None: ([], [(None, None)]),
    }
    left_df, right_df = (
        make_df(
            spark,
            [(name, *row) for name in cases for row in cases[name][side]],
            "name string, a double, b double",
        )
        for side in (0, 1)
    )
    assert_same_rows(
        find_differing_groups(left_df, right_df, "name"),
        [(name,) for name in cases if name != "reordered"],
    )


def test_row_level_diff_covers_only_first_changed_month_per_symbol(spark, warehouse):
    prices = warehouse.table(STOCK_PRICES)
    prices.overwrite(make_df(spark, [*BARS, bar("GONE", 3, 1.0)], "stock_prices"))
    previous_folders = prices.version().folders
    corrected_rows = [
        bar("A", i, None) if i in (40, 45, 100) else row for i, row in enumerate(BARS)
    ]
    prices.overwrite(
        make_df(spark, [*corrected_rows, bar("NEW", 70, 1.0)], "stock_prices")
    )
    change = TableChange(prices, previous_folders, prices.version().folders)
    with mock.patch(
        "tickerloom.warehouse.changes.differing_rows", side_effect=differing_rows
    ) as diff_spy:
        assert_same_rows(
            change.first_days(), [("A", day(40)), ("GONE", day(3)), ("NEW", day(70))]
        )
    assert [df.count() for df in diff_spy.call_args.args] == [28 + 1, 28 + 1]
    assert_same_rows(change.symbols(), [("A",), ("GONE",), ("NEW",)])


@pytest.mark.parametrize("months, gathered", [(4, False), (70, True)])
def test_refresh_skips_shuffle_for_unchanged_rows_and_rebalances_new_rows_only_for_many_partitions(
    spark, warehouse, capsys, months, gathered
):
    prices = warehouse.table(STOCK_PRICES)
    enriched = warehouse.table(ENRICHED_PRICES)

    def refresh_model():
        get_model_plan = build_model_plans(
            {spec.name: warehouse.read(spec) for spec in HISTORY_TABLES}
        )
        ModelRefresh(warehouse).renew(MODELS[ENRICHED_PRICES.name], get_model_plan)
        return get_model_plan(ENRICHED_PRICES.name)

    bars_df = make_df(
        spark,
        [bar(symbol, 31 * n, 1.0 + n) for symbol in "AB" for n in range(months)],
        "stock_prices",
    )
    prices.overwrite(bars_df)
    refresh_model()
    existing_files = set(enriched.read().inputFiles())
    upsert(prices, make_df(spark, [bar("A", 0, 9.0)], "stock_prices"))
    original_sort = type(bars_df).sortWithinPartitions
    with mock.patch.object(
        type(bars_df), "sortWithinPartitions", autospec=True, side_effect=original_sort
    ) as sort_spy:
        expected_df = refresh_model()
    plans = {}
    for call in sort_spy.call_args_list:
        call.args[0].explain()
        plans["kept" if existing_files & set(call.args[0].inputFiles()) else "new"] = (
            capsys.readouterr().out
        )
    assert "Exchange hashpartitioning" not in plans["kept"]
    assert ("REBALANCE" in plans["new"]) == gathered
    assert_same_rows(enriched.read(), expected_df)
    assert len(enriched.version().folders) == months


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(100_000).selectExpr(
        "id", "string(id % 7) AS symbol", "string(id) AS url"
    )
    filtered_df = apply_bloom_filter(df, df.where("id % 10 = 0"), ["symbol", "url"])
    assert filtered_df.where("id % 10 = 0").count() == 10_000
    assert filtered_df.count() < 10_100


def test_imported_news_is_partitioned_by_month_and_sorted_by_symbol(
    spark, warehouse, tmp_path
):
    stories = [
        (symbol, day(n), "news", 0.5, None, f"url{n}")
        for n in (40, 0, 1, 1)
        for symbol in "CAB"
    ]
    set_up(warehouse, write_tables(tmp_path / "history", news_sentiment=stories))
    news = warehouse.table(NEWS_SENTIMENT)
    assert_same_rows(news.read(), stories)
    assert news.periods() == {"2021-01-01", "2021-02-01"}
    for file in news.read().inputFiles():
        file_rows = spark.read.parquet(file).select("symbol", "date").collect()
        assert file_rows == sorted(file_rows)
