"""Export the predefined reports as CSV."""

from __future__ import annotations

import uuid
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.operators.rows import union_all
from tickerloom.plans.reports import REPORTS, run_report
from tickerloom.session import run_concurrently, new_scratch_path
from tickerloom.sources.tables import read_table
from tickerloom.warehouse.files import HadoopFiles

# Follow RFC 4180: escape quotes by doubling them and preserve whitespace.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_reports(prices: DataFrame, output_dir: str) -> None:
    """Write each report to `output_dir/NAME`, replacing any previous export.

    Reports are written to staging paths and renamed once all are complete, so a failed write leaves the previous
    export intact. Nothing is deleted: replaced reports are archived under `_earlier`, which Spark readers ignore.

    Rows are sorted by symbol and date, both within and across files. Range partitioning by symbol lets the reports'
    window functions and this ordering share a single shuffle.
    """
    fs = HadoopFiles(prices.sparkSession)
    run_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    staging_prefix = f"{output_dir}/_drafts/{run_id}"
    partitioned_df = prices.select("symbol", "date", "close_price").repartitionByRange(
        "symbol"
    )

    def write_report(name: str) -> None:
        run_report(name, partitioned_df).sortWithinPartitions(
            "symbol", "date"
        ).write.csv(f"{staging_prefix}-{name}", **CSV_OPTIONS)

    run_concurrently(
        prices.sparkSession, *[partial(write_report, name) for name in REPORTS]
    )
    for name in REPORTS:
        if fs.exists(f"{output_dir}/{name}"):
            fs.rename(f"{output_dir}/{name}", f"{output_dir}/_earlier/{run_id}/{name}")
        fs.rename(f"{staging_prefix}-{name}", f"{output_dir}/{name}")


def describe_export(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read each exported report and return its header, row count and null count across numeric columns."""

    def describe_report(name: str) -> DataFrame:
        report_df = spark.read.csv(
            f"{output_dir}/{name}", multiLine=True, **CSV_OPTIONS
        )
        numeric_columns = [
            column for column in report_df.columns if column not in ("symbol", "date")
        ]
        return report_df.agg(
            F.lit(name).alias("report"),
            F.lit(",".join(report_df.columns)).alias("header"),
            F.count("*").alias("row_count"),
            F.expr(
                " + ".join(f"count_if({column} IS NULL)" for column in numeric_columns)
            ).alias("null_values"),
        )

    return union_all(
        run_concurrently(spark, *[partial(describe_report, name) for name in REPORTS])
    )


def analytics_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the four reports and return a summary of the output files."""
    output_dir = new_scratch_path(spark, "export")
    export_reports(read_table(spark, data_dir, "stock_prices"), output_dir)
    return describe_export(spark, output_dir)
