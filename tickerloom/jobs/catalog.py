"""Publish warehouse tables to the Spark catalog for other sessions and the cost-based optimizer."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from tickerloom.plans.models import MODEL_TABLES
from tickerloom.session import run_concurrently
from tickerloom.warehouse.changes import Bookmark
from tickerloom.warehouse.schema import CORE_TABLES, STOCK_PRICES, TableSpec
from tickerloom.warehouse.store import Warehouse
from tickerloom.warehouse.table import Table


def publish_to_catalog(
    warehouse: Warehouse,
    database: str,
    specs: Sequence[TableSpec] = (*CORE_TABLES, *MODEL_TABLES),
) -> None:
    """Register tables and materialized models as external catalog tables and compute their statistics.

    The catalog allows one location per partition, so fragmented tables are compacted first; registration itself
    copies no data. The catalog stays pinned to this version until the next call.
    """
    _create_database(warehouse, database)
    run_concurrently(
        warehouse.spark,
        *(
            partial(_register_and_analyse, warehouse.table(spec), database)
            for spec in specs
        ),
    )


def compute_catalog_statistics(
    warehouse: Warehouse, specs: Sequence[TableSpec]
) -> None:
    """Make row counts and column statistics available to the optimizer when these tables are queried by name.

    Spark reads statistics only from its catalog, so the temp views are pointed at analysed catalog tables in a
    database dedicated to this warehouse. Analysing requires a table scan and is skipped for unchanged tables. After a
    table's next write, its view reads the new files without statistics rather than stale files with statistics.
    """
    spark = warehouse.spark
    database = f"warehouse_{uuid.uuid5(uuid.NAMESPACE_URL, warehouse.location).hex}"
    bookmark = Bookmark(warehouse, "planner_statistics")
    stale_specs = [
        spec
        for spec in specs
        if bookmark.change_of(spec).happened
        or not spark.catalog.tableExists(f"{database}.{spec.name}")
    ]
    publish_to_catalog(warehouse, database, stale_specs)
    bookmark.move(
        {spec.name: warehouse.table(spec).version().folders for spec in specs}
    )
    warehouse.register(*specs)
    for spec in specs:
        spark.table(f"{database}.{spec.name}").select(
            *spec.columns
        ).createOrReplaceTempView(spec.name)


def publish_bucketed_prices(
    warehouse: Warehouse, database: str, buckets: int
) -> DataFrame:
    """Copy the prices into the catalog table `stock_prices_by_symbol`, bucketed by symbol, and return it.

    Windows partitioned by symbol need no shuffle on this copy, so it is worthwhile when several analyses follow a load.
    """
    _create_database(warehouse, database)
    table_name = f"`{database}`.stock_prices_by_symbol"
    writer = (
        warehouse.read(STOCK_PRICES)
        .repartition(buckets, "symbol")
        .write.bucketBy(buckets, "symbol")
    )
    writer.sortBy("symbol", "date").saveAsTable(
        table_name,
        format="parquet",
        mode="overwrite",
        path=f"{warehouse.location}/_bucketed/{uuid.uuid4().hex}",
    )
    return warehouse.spark.table(table_name)


def _create_database(warehouse: Warehouse, database: str) -> None:
    warehouse.spark.sql(
        f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {warehouse.location + '/_catalog'!r}"
    )


def _register_and_analyse(table: Table, database: str) -> None:
    periods = [folder.period for folder in table.version().folders]
    if None in periods or len(set(periods)) < len(periods):
        table.compact()
    run_sql = table.spark.sql
    name = f"`{database}`.{table.spec.name}"
    run_sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({table.spec.schema}, period string) USING parquet "
        f"PARTITIONED BY (period) LOCATION {table.location + '/data'!r}"
    )
    catalog_periods = {
        partition.removeprefix("period=")
        for (partition,) in run_sql(f"SHOW PARTITIONS {name}").collect()
    }
    partition_paths = {
        folder.period: table.path_of(folder) for folder in table.version().folders
    }
    for period, path in partition_paths.items():
        partition = f"PARTITION (period = '{period}')"
        run_sql(
            f"ALTER TABLE {name} {f'{partition} SET' if period in catalog_periods else f'ADD {partition}'} LOCATION {path!r}"
        )
    for period in catalog_periods - set(partition_paths):
        run_sql(f"ALTER TABLE {name} DROP PARTITION (period = '{period}')")
    run_sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS FOR ALL COLUMNS")
