"""Data quality check runner. A model's row-level checks share one scan; only the other check types shuffle."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.operators.rows import union_all
from tickerloom.plans.models import ENRICHED_PRICES, RelationResolver, build_model_plans
from tickerloom.quality.checks import CHECKS, Check, Relationship, RowCheck, Unique
from tickerloom.session import materialize
from tickerloom.sources.tables import read_history
from tickerloom.warehouse.schema import TableSpec
from tickerloom.warehouse.store import Warehouse

QUALITY_REPORT = TableSpec(
    "quality_report",
    dict(
        model="string",
        rule="string",
        column_name="string",
        violations="bigint",
        row_count="bigint",
        suite_passed="boolean",
    ),
    key=("model", "rule", "column_name"),
)


def count_violations(
    resolver: RelationResolver, checks: Sequence[Check] = CHECKS
) -> DataFrame:
    """Return one row per check, with its `violations` and its model's `row_count`."""
    results = []
    aggs_by_model = defaultdict(dict)
    for check in checks:
        if isinstance(check, RowCheck):
            aggs_by_model[check.model][check] = f"count_if({check.violated})"
        else:
            results.append(_run_key_check(resolver, check))
    results += [
        _build_report(resolver(model), aggs, "count(*)")
        for model, aggs in aggs_by_model.items()
    ]
    return union_all(results)


def run_checks(
    warehouse: Warehouse, resolver: RelationResolver, checks: Sequence[Check] = CHECKS
) -> DataFrame:
    """Run the checks, then write and return the report. `suite_passed` is true if there are no violations."""
    suite_result = count_violations(resolver, checks).selectExpr(
        "collect_list(struct(*)) AS one_per_check",
        "max(violations) = 0 AS suite_passed",
    )
    return warehouse.table(QUALITY_REPORT).overwrite(
        suite_result.selectExpr("inline(one_per_check)", "suite_passed")
    )


def summarise_by_model(report: DataFrame) -> DataFrame:
    """Return the number of rows, checks, failed checks and violations for each model."""
    return report.groupBy("model").agg(
        F.max("row_count").alias("row_count"),
        F.expr("int(count(*)) AS check_count"),
        F.expr("int(count_if(violations > 0)) AS failed_checks"),
        F.sum("violations").alias("violations"),
    )


def _run_key_check(
    resolver: RelationResolver, check: Unique | Relationship
) -> DataFrame:
    """Run a uniqueness or relationship check, pre-aggregating by key so that hot keys do not skew the shuffle."""
    key_counts = (
        resolver(check.model)
        .groupBy(F.col(check.column).alias("value"))
        .agg(F.count("*").alias("row_count"))
    )
    if isinstance(check, Unique):
        violations_sql = "count_if(value IS NOT NULL AND row_count > 1)"
    else:
        parent_keys = (
            resolver(check.parent).selectExpr(f"{check.column} AS known").distinct()
        )
        key_counts = key_counts.join(parent_keys, F.expr("value = known"), "left")
        violations_sql = "coalesce(sum(row_count) FILTER (WHERE value IS NOT NULL AND known IS NULL), 0)"
    return _build_report(
        key_counts, {check: violations_sql}, "coalesce(sum(row_count), 0)"
    )


def _build_report(
    df: DataFrame, aggs_by_check: dict[Check, str], row_count_sql: str
) -> DataFrame:
    """Evaluate the checks' SQL aggregates in a single pass and return one row per check."""
    results_sql = ", ".join(
        f"struct('{check.model}' AS model, '{check.rule}' AS rule, '{check.column}' AS column_name, "
        f"{violations_sql} AS violations)"
        for check, violations_sql in aggs_by_check.items()
    )
    aggregated_df = df.selectExpr(
        f"array({results_sql}) AS outcomes", f"{row_count_sql} AS row_count"
    )
    return aggregated_df.selectExpr("inline(outcomes)", "row_count")


def quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the violation count for each of the 61 data quality checks."""
    input_dfs = read_history(spark, data_dir)
    # Five models use the enriched prices, so materialize them once to avoid recomputation.
    input_dfs[ENRICHED_PRICES.name] = materialize(
        build_model_plans(input_dfs)(ENRICHED_PRICES.name)
    )
    report = run_checks(Warehouse.scratch(spark), build_model_plans(input_dfs))
    return report.select("model", "rule", "column_name", "violations")
