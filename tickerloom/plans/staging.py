"""Staging layer: lightly normalises the source tables and adds the run timestamp."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.functions.text import title_case
from tickerloom.sources.tables import read_table


def with_loaded_at(df: DataFrame, run_time: datetime | None = None) -> DataFrame:
    """Add `loaded_at` as a literal timestamp, so it stays the same when the DataFrame is re-evaluated."""
    return df.withColumn("loaded_at", F.lit(run_time or datetime.now(UTC)))


def normalise_companies(companies: DataFrame) -> DataFrame:
    """Convert sector names to title case, since the provider's casing is inconsistent."""
    return companies.withColumn("sector", title_case("sector"))


def staged_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the companies with normalised sector names and the run timestamp."""
    return with_loaded_at(
        normalise_companies(read_table(spark, data_dir, "dim_metadata"))
    )
