"""A warehouse is a root folder with one subfolder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerloom.session import new_scratch_path
from tickerloom.sources.tables import table_paths
from tickerloom.warehouse.files import HadoopFiles
from tickerloom.warehouse.names import register_view
from tickerloom.warehouse.schema import CORE_TABLES, TableSpec
from tickerloom.warehouse.table import Table


class Warehouse:
    """The tables under `location`, which may be on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = HadoopFiles(spark).qualified(location)

    @classmethod
    def scratch(
        cls, spark: SparkSession, data_dir: str | None = None, *specs: TableSpec
    ) -> Warehouse:
        """Create a warehouse in the shared scratch folder, with the `specs` tables shallow-cloned from `data_dir`.

        No data is copied and `data_dir` is never modified, so use this to test a job against real data.
        """
        warehouse = cls(spark, new_scratch_path(spark, "warehouse"))
        for spec in specs:
            warehouse.table(spec).create(adopt=table_paths(spark, data_dir, spec.name))
        return warehouse

    def table(self, spec: TableSpec) -> Table:
        return Table(self.spark, f"{self.location}/{spec.name}", spec)

    def read(self, spec: TableSpec) -> DataFrame:
        return self.table(spec).read()

    def create(self, *specs: TableSpec) -> None:
        """Create the given tables if they do not exist."""
        for spec in specs:
            self.table(spec).create()

    def register(self, *specs: TableSpec) -> None:
        """Register tables as temp views that refresh after every write. Defaults to the six core tables."""
        for table in map(self.table, specs or CORE_TABLES):
            register_view(self.spark, table.spec.name, table.location, table.read)

    def superseded(self) -> list[str]:
        """List data folders unreferenced by any table's latest version. They are safe to delete while no job runs."""
        table_names = HadoopFiles(self.spark).names(self.location)
        return [
            path
            for name in table_names
            for path in self.table(TableSpec(name, {}, key=())).superseded()
        ]
