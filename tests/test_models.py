"""Tests for the warehouse models, incremental updates, data quality checks and report exports."""

import csv
from statistics import stdev

import pytest
from pyspark.sql import functions as F

from tests.stops import assert_same_contents, read_warehouse_contents, stopping_at
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    bar,
    day,
    make_df,
    history,
    collect_sorted_rows,
    run_sql,
)
from tickerloom.functions.text import title_case
from tickerloom.jobs.build import build_models
from tickerloom.jobs.bulk import load_staged_prices
from tickerloom.jobs.export import export_reports
from tickerloom.jobs.performance import extend_performance, repair_performance
from tickerloom.jobs.progress import price_progress
from tickerloom.plans.crosscheck import (
    DAILY_STOCK_PERFORMANCE_SQL,
    MODEL_SQL,
    NORMALISED_COMPANIES_SQL,
)
from tickerloom.plans.marts import daily_performance, enrich_prices
from tickerloom.plans.models import (
    DAILY_PERFORMANCE,
    ENRICHED_PRICES,
    FUNDAMENTAL_RATIOS,
    MODEL_TABLES,
)
from tickerloom.plans.reports import REPORTS, run_report
from tickerloom.plans.staging import normalise_companies, staged_companies
from tickerloom.quality.checks import CHECKS, Relationship, RowCheck, Unique, not_null
from tickerloom.quality.suite import QUALITY_REPORT, run_checks
from tickerloom.sources.tables import read_table
from tickerloom.warehouse.merge import upsert
from tickerloom.warehouse.schema import DIM_METADATA, HISTORY_TABLES, STOCK_PRICES
from tickerloom.warehouse.store import Warehouse


def recompute_performance(warehouse):
    companies = normalise_companies(warehouse.read(DIM_METADATA))
    return daily_performance(enrich_prices(warehouse.read(STOCK_PRICES), companies))


def test_daily_performance_matches_hand_calculated_values(spark):
    prices = make_df(
        spark,
        history("A", [100, 110, 99, 99, 198]) + history("B", [1, 2]),
        "stock_prices",
    )
    mart = daily_performance(
        enrich_prices(prices, make_df(spark, [], "dim_metadata"))
    ).where("symbol = 'A'")
    assert_same_rows(
        mart.select(
            "symbol_date", "daily_return", "sma_5", "cumulative_return", "volatility_21"
        ),
        [
            ("A_2021-01-04", None, 100.0, 0.0, None),
            ("A_2021-01-05", 0.1, 105.0, 0.1, None),
            ("A_2021-01-06", -0.1, 103.0, -0.01, stdev([0.1, -0.1])),
            ("A_2021-01-07", 0.0, 102.0, -0.01, 0.1),
            ("A_2021-01-08", 1.0, 121.2, 0.98, stdev([0.1, -0.1, 0, 1])),
        ],
    )


def test_title_case(spark):
    cases = [
        ("REAL  ESTATE ", "Real  Estate "),
        ("oil&gas", "Oil&Gas"),
        ("3D éNERGIE", "3d Énergie"),
    ]
    cases += [("", ""), (None, None)]
    df = make_df(spark, [(text,) for text, _ in cases], "text string")
    assert_same_rows(df.select("text", title_case("text")), cases)


def test_staged_companies_share_one_load_timestamp(spark, odd_dir):
    staged = staged_companies(spark, odd_dir)
    assert_matches_sql(staged.drop("loaded_at"), odd_dir, NORMALISED_COMPANIES_SQL)
    timestamps = {row.loaded_at for _ in range(2) for row in staged.collect()}
    assert len(timestamps) == 1 and None not in timestamps


def test_incremental_mart_build_matches_full_rebuild(spark, odd_dir):
    warehouse = Warehouse.scratch(spark, odd_dir, DIM_METADATA)
    for last_day in (-390, 0, 1, 999):
        prices = read_table(spark, odd_dir, "stock_prices").where(
            F.col("date") <= day(last_day)
        )
        warehouse.table(STOCK_PRICES).overwrite(prices)
        extend_performance(warehouse)
    assert_matches_sql(
        warehouse.read(DAILY_PERFORMANCE), odd_dir, DAILY_STOCK_PERFORMANCE_SQL
    )
    assert not extend_performance(warehouse).added


@pytest.mark.parametrize("knows_the_bars", [True, False])
def test_mart_repair_matches_full_rebuild_after_interruption(
    spark, odd_dir, knows_the_bars
):
    warehouse = Warehouse.scratch(spark, odd_dir, STOCK_PRICES, DIM_METADATA)
    extend_performance(warehouse)
    merge_result = load_staged_prices(
        warehouse, read_table(spark, odd_dir, "staging_stock_prices")
    )
    changed_bars = merge_result.loaded() if knows_the_bars else None
    with stopping_at(DAILY_PERFORMANCE.name):
        repair_performance(warehouse, changed_bars)
    repair_performance(warehouse, changed_bars)
    assert_same_rows(
        warehouse.read(DAILY_PERFORMANCE), recompute_performance(warehouse)
    )
    assert not repair_performance(warehouse, changed_bars).added


def test_failed_model_keeps_existing_data_and_blocks_only_downstream_models(
    spark, odd_dir
):
    warehouse = Warehouse.scratch(spark, odd_dir, *HISTORY_TABLES)
    build_models(warehouse)
    for name, expected_sql in MODEL_SQL.items():
        model_df = spark.table(name).drop("loaded_at")
        assert_same_rows(
            model_df, run_sql(odd_dir, expected_sql).select(model_df.columns)
        )

    upsert(
        warehouse.table(STOCK_PRICES),
        make_df(spark, [bar("S1", 90, 7.0), bar("ONE", 0, 6.0)], "stock_prices"),
    )
    price_progress(warehouse)
    snapshot = read_warehouse_contents(warehouse)
    with stopping_at(ENRICHED_PRICES.name, raises="Not built") as exc_info:
        build_models(warehouse)
    assert exc_info.value.not_built == [
        spec.name for spec in MODEL_TABLES if spec is not FUNDAMENTAL_RATIOS
    ]
    assert_same_contents(warehouse, snapshot)

    with stopping_at(DAILY_PERFORMANCE.name, raises="Not built") as exc_info:
        build_models(warehouse)
    assert exc_info.value.not_built == [DAILY_PERFORMANCE.name]
    changed = {
        name
        for name, rows in read_warehouse_contents(warehouse).items()
        if len(rows) != len(snapshot[name])
    }
    assert changed == {
        "int_stock_prices_enriched",
        "mart_sector_volume_summary",
        "mart_macro_stock_correlation",
    }

    build_models(warehouse)
    assert_same_rows(
        warehouse.read(DAILY_PERFORMANCE), recompute_performance(warehouse)
    )


def test_declared_checks_are_unique():
    assert (
        len({(check.model, check.rule, check.column) for check in CHECKS})
        == len(CHECKS)
        == 61
    )


def test_quality_report_records_violations_per_check_type_and_suite_status(
    spark, warehouse
):
    models = {
        "child": make_df(
            spark,
            [("a",), ("a",), ("a",), ("b",), ("",), (None,), (None,)],
            "code string",
        ),
        "parent": make_df(spark, [("b",), ("b",), ("",)], "code string"),
    }
    checks = [
        *not_null("child", "code"),
        Unique("child", "code"),
        Relationship("child", "code", "parent"),
        RowCheck("child", "short", "code", "length(code) > 1"),
    ]
    run_checks(warehouse, models.get, checks)
    assert_same_rows(
        warehouse.read(QUALITY_REPORT).select(
            "rule", "violations", "row_count", "suite_passed"
        ),
        [
            ("not_null", 2, 7, False),
            ("unique", 1, 7, False),
            ("relationships", 3, 7, False),
            ("short", 0, 7, False),
        ],
    )
    assert run_checks(warehouse, models.get, checks[-1:]).first().suite_passed


def test_export_is_globally_sorted_round_trips_and_overwrites_previous(
    spark, odd_dir, tmp_path, many_tasks
):
    prices = read_table(spark, odd_dir, "stock_prices")
    export_reports(make_df(spark, [bar("GONE", 0, 1.0)], "stock_prices"), str(tmp_path))
    export_reports(prices, str(tmp_path))
    with pytest.raises(Exception, match="stopped by the test"):
        export_reports(
            prices.where("raise_error('stopped by the test') IS NULL"), str(tmp_path)
        )
    for name in REPORTS:
        report, actual = run_report(name, prices), []
        for part_file in sorted((tmp_path / name).rglob("*.csv")):
            with part_file.open(newline="", encoding="utf-8") as file:
                header, *rows = csv.reader(file)
            assert header == report.columns
            actual += [
                (symbol, date, *[float(text) if text else None for text in rest])
                for symbol, date, *rest in rows
            ]
        assert actual == [
            (symbol, str(date), *rest)
            for symbol, date, *rest in collect_sorted_rows(report)
        ]
