"""Reader for the optional table of modifiers, which negate, intensify or dampen the sentiment words after them."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tickerloom.sources.tables import read_table
from tickerloom.warehouse.files import HadoopFiles

MAX_MODIFIERS = 10_000


def read_modifiers(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Read `sentiment_modifiers` as a mapping of `token` to `kind`. Return an empty dict if the table is missing."""
    if not HadoopFiles(spark).exists(f"{data_dir}/sentiment_modifiers.parquet"):
        return {}
    rows = (
        read_table(spark, data_dir, "sentiment_modifiers")
        .dropna()
        .take(MAX_MODIFIERS + 1)
    )
    if len(rows) > MAX_MODIFIERS:
        raise ValueError(f"sentiment_modifiers may have at most {MAX_MODIFIERS} rows")
    return dict(rows)
