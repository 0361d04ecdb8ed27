"""Reader for the regulator's registry of filers, which maps tickers to CIKs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.sources.tables import read_table
from tickerloom.warehouse.files import HadoopFiles

REGISTRY_SCHEMA = "map<string, struct<ticker string, cik_str bigint, title string>>"


def read_registry(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read the published JSON registry (an object keyed by position), falling back to the `ticker_registry` table."""
    json_path = f"{landing_dir}/ticker_registry.json"
    if not HadoopFiles(spark).exists(json_path):
        return read_table(spark, landing_dir, "ticker_registry")
    entries = F.explode(
        F.from_json("value", REGISTRY_SCHEMA, {"mode": "FAILFAST"})
    ).alias("position", "entry")
    registry = spark.read.text(json_path, wholetext=True).select(entries)
    return registry.selectExpr("bigint(position) AS entry_no", "entry.*")
