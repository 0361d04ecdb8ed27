"""Build the warehouse models."""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import UTC, datetime
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tickerloom.functions.dates import date_span
from tickerloom.jobs.renewal import ModelRefresh
from tickerloom.operators.rows import union_all
from tickerloom.plans import models
from tickerloom.plans.models import MODELS, Model, build_model_plans, tables_behind
from tickerloom.sources.tables import WAREHOUSE_TABLES, read_history
from tickerloom.warehouse.names import register_view
from tickerloom.warehouse.schema import HISTORY_TABLES, TableSpec
from tickerloom.warehouse.store import Warehouse


class BuildFailed(RuntimeError):
    """Raised when models fail to build. They and their dependents keep their previous data; the rest are built."""

    def __init__(self, not_built: list[str]):
        super().__init__(f"Not built: {', '.join(not_built)}")
        self.not_built = not_built


def build_models(
    warehouse: Warehouse, full_refresh: bool = False
) -> dict[str, DataFrame]:
    """Build each model as soon as its dependencies are ready and register it as a view.

    Materialized models are refreshed incrementally, with the same result as a full rebuild: only data affected by
    changed inputs is recomputed, and only changed partitions are written. `full_refresh` rewrites the entire table,
    which is required after a model's definition changes.
    """
    warehouse.create(*HISTORY_TABLES)
    run_time = datetime.now(UTC)
    model_refresh = ModelRefresh(warehouse)
    source_dfs = {spec.name: warehouse.read(spec) for spec in HISTORY_TABLES}
    futures: dict[str, Future[DataFrame]] = {}

    def resolve_input(name: str) -> DataFrame:
        return source_dfs[name] if name in source_dfs else futures[name].result()

    def build_model(model: Model) -> DataFrame:
        inputs = {name: resolve_input(name) for name in model.inputs}
        if model.table:
            model_refresh.renew(model, inputs.get, rebuild=full_refresh)
        return _register_model(warehouse, model, run_time)

    with ThreadPoolExecutor(len(MODELS)) as pool:
        for name, model in MODELS.items():
            futures[name] = pool.submit(
                inheritable_thread_target(warehouse.spark)(build_model), model
            )
    failed_models = [name for name, future in futures.items() if future.exception()]
    if failed_models:
        raise BuildFailed(failed_models) from futures[failed_models[0]].exception()
    return {name: future.result() for name, future in futures.items()}


def open_models(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Register the latest build of each model as a view in this session and return the DataFrames by name."""
    run_time = datetime.now(UTC)
    return {
        name: _register_model(warehouse, model, run_time)
        for name, model in MODELS.items()
    }


def _register_model(
    warehouse: Warehouse, model: Model, run_time: datetime
) -> DataFrame:
    """Register a view that tracks the model's table, or its source table for a staging model."""
    table = warehouse.table(model.table or WAREHOUSE_TABLES[model.inputs[0]])
    read = (
        table.read
        if model.table
        else partial(model.rows, lambda _: table.read(), run_time)
    )
    return register_view(warehouse.spark, model.name, table.location, read)


def describe_models(model_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per model with its materialization, row count and date range."""
    return union_all(
        df.selectExpr(
            f"'{name}' AS model",
            f"'{MODELS[name].materialized}' AS materialized",
            "count(*) AS row_count",
            *date_span(
                next(
                    (
                        column
                        for column in ("date", "period_end_date")
                        if column in df.columns
                    ),
                    None,
                )
            ),
        )
        for name, df in model_dfs.items()
    )


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the five staging views, the enriched price table and the five marts, and return a summary."""
    return describe_models(
        build_models(Warehouse.scratch(spark, data_dir, *HISTORY_TABLES))
    )


def _build_single_model(
    spark: SparkSession, data_dir: str, spec: TableSpec
) -> DataFrame:
    """Build one model directly from the tables in `data_dir`, without materializing intermediate models."""
    model_df = build_model_plans(
        read_history(spark, data_dir, tables_behind(spec.name))
    )(spec.name)
    return Warehouse.scratch(spark).table(spec).overwrite(model_df)


def stock_prices_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each price bar with company and calendar attributes, its daily return and the symbol's first close."""
    return _build_single_model(spark, data_dir, models.ENRICHED_PRICES)


def daily_stock_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the main mart: return, 5- and 20-day SMAs, 21-day volatility and cumulative return per symbol and day."""
    return _build_single_model(spark, data_dir, models.DAILY_PERFORMANCE)


def sector_volume_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sector mart: total volume and mean daily return per sector and trading day."""
    return _build_single_model(spark, data_dir, models.SECTOR_VOLUMES)


def fundamental_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fundamentals mart: five metrics per reporting period, plus revenue growth and debt to assets."""
    return _build_single_model(spark, data_dir, models.FUNDAMENTAL_RATIOS)


def macro_stock_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the macro mart: daily close and return joined to macro indicators on the exact date."""
    return _build_single_model(spark, data_dir, models.MACRO_OVERLAY)


def sentiment_vs_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sentiment mart: mean daily headline sentiment with same-day and next-trading-day returns."""
    return _build_single_model(spark, data_dir, models.SENTIMENT_AND_RETURNS)
