"""Bulk loads that validate each symbol or series as one batch, so an invalid batch does not block the others."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.jobs.intake import fail_if_any
from tickerloom.operators.joins import broadcast_if_small
from tickerloom.operators.rows import union_all
from tickerloom.session import run_concurrently, materialize
from tickerloom.sources.json_lines import (
    truncate_strings,
    read_json_lines,
    stage_json_lines,
)
from tickerloom.sources.tables import read_table
from tickerloom.warehouse.merge import upsert
from tickerloom.warehouse.schema import HISTORY_TABLES, TableSpec
from tickerloom.warehouse.store import Warehouse


def rejected_batches_spec(spec: TableSpec) -> TableSpec:
    """Return the spec of the table that records the batches rejected by the latest load of `spec`."""
    columns = dict(
        subject="string",
        reason="string",
        row_count="bigint",
        missing_rows="bigint",
        overflow_rows="bigint",
    )
    return TableSpec(f"refused_{spec.name}", columns, key=("subject",))


def load_batches(
    warehouse: Warehouse, spec: TableSpec, path: str, strict: bool = False
) -> DataFrame:
    """Upsert the batches in JSON Lines files that satisfy the table's constraints; return one summary row per batch.

    A batch is all rows with the same `subject`, the raw value of the first key column. The entire batch is rejected if
    any row is missing a required value or has an out-of-range number; in strict mode this fails the load. Oversized
    strings are truncated rather than rejected, and incoming rows are not deduplicated. A malformed line fails the
    load, and a failed load writes nothing.
    """
    raw_df = read_json_lines(warehouse.spark, path, spec.schema).withColumn(
        "subject", F.col(spec.key[0])
    )
    truncated_df = materialize(truncate_strings(raw_df, spec.widths))
    reason_exprs = "IF(missing_rows > 0, 'missing_value', NULL), IF(overflow_rows > 0, 'out_of_range', NULL)"
    batch_stats = materialize(
        truncated_df.groupBy("subject")
        .agg(
            F.count("*").alias("row_count"),
            F.expr(f"count_if({spec.lacks_value}) AS missing_rows"),
            F.expr(f"count_if({spec.out_of_range}) AS overflow_rows"),
            F.count_if("was_cut").alias("long_rows"),
        )
        .selectExpr("*", f"nullif(concat_ws(', ', {reason_exprs}), '') AS reason")
    )
    rejected_batches = batch_stats.where("reason IS NOT NULL")
    if strict:
        fail_if_any(
            rejected_batches.select("subject", "reason"),
            f"Some batches of {spec.name} break its constraints",
        )
    warehouse.table(rejected_batches_spec(spec)).overwrite(rejected_batches)
    rejected_keys = broadcast_if_small(
        rejected_batches.selectExpr("subject AS refused")
    )
    upsert(
        warehouse.table(spec),
        truncated_df.join(rejected_keys, F.expr("subject <=> refused"), "left_anti"),
    )
    return batch_stats.selectExpr(
        f"'{spec.name}' AS table_name",
        "* EXCEPT (reason)",
        "IF(reason IS NULL, row_count, 0) AS loaded_rows",
    )


def constrained_bulk_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-load all five history tables with constraints enforced and report the outcome per symbol or series."""
    warehouse = Warehouse.scratch(spark)

    def load_table(spec: TableSpec) -> DataFrame:
        return load_batches(
            warehouse, spec, stage_json_lines(read_table(spark, data_dir, spec.name))
        )

    return union_all(
        run_concurrently(spark, *(partial(load_table, spec) for spec in HISTORY_TABLES))
    )
