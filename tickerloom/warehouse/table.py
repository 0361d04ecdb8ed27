"""A versioned Parquet table with atomic writes.

Plain Parquet has no transactions, and overwriting a folder in place loses rows if the job fails midway. Each write is
therefore staged in a new folder, then committed by publishing a small numbered manifest of the table's folders.
Readers use the latest manifest, so a job that fails before committing leaves the table unchanged. Files are never
modified or deleted, so a DataFrame always reads the snapshot it was created from.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Collection, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.warehouse.files import HadoopFiles, Journal
from tickerloom.warehouse.names import refresh_views
from tickerloom.warehouse.schema import TableSpec

MAX_LOOSE_FOLDERS = 32
MAX_FILES_PER_TASK = 64


class ConcurrentWriteError(RuntimeError):
    """Another job modified the table after this job read it. Nothing was committed; retry the job."""


class Folder(NamedTuple):
    """Parquet files for one partition. External (adopted) files may span any partitions, so their `period` is None."""

    path: str
    period: str | None
    compact: bool


class Version(NamedTuple):
    """A committed snapshot of a table. Version 0 means the table has not been created yet."""

    number: int
    folders: tuple[Folder, ...]


def filter_folders_by_period(
    folders: Sequence[Folder], periods: Collection[str]
) -> list[Folder]:
    """Return the folders that may contain rows for the given periods."""
    return [
        folder
        for folder in folders
        if folder.period is None or folder.period in periods
    ]


def needs_repartition(periods: Collection[str]) -> bool:
    """Return whether a task writing to all these partitions would create enough files to justify a shuffle."""
    return len(periods) > MAX_FILES_PER_TASK


class Table:
    """A table defined by `spec` and stored under `location`. A table that was never written reads as empty."""

    def __init__(self, spark: SparkSession, location: str, spec: TableSpec):
        self.spark = spark
        self.location = location
        self.spec = spec
        self._files = HadoopFiles(spark)
        self._versions = Journal(spark, f"{location}/_versions")

    def version(self) -> Version:
        """Return the latest committed version."""
        number, folders = self._versions.latest()
        return Version(number, tuple(Folder(**folder) for folder in folders or ()))

    def exists(self) -> bool:
        return self._versions.has(1)

    def create(self, adopt: Sequence[str] = ()) -> None:
        """Create the table if it does not exist. External Parquet paths in `adopt` are referenced without copying."""
        if not self.exists():
            self.publish(
                Version(0, ()),
                [Folder(self._files.qualified(path), None, False) for path in adopt],
            )

    def read(self, folders: Sequence[Folder] | None = None) -> DataFrame:
        """Read the given folders, defaulting to those of the latest version."""
        folders = self.version().folders if folders is None else folders
        if not folders:
            null_columns = ", ".join(
                f"CAST(NULL AS {dtype}) AS {name}"
                for name, dtype in self.spec.columns.items()
            )
            return self.spark.sql(f"SELECT {null_columns} WHERE false")
        return self.spark.read.schema(self.spec.schema).parquet(
            *map(self.path_of, folders)
        )

    def path_of(self, folder: Folder) -> str:
        """Return a folder's full path. Managed folders use table-relative paths so the warehouse can be moved."""
        return (
            folder.path if folder.period is None else f"{self.location}/{folder.path}"
        )

    def period(self) -> Column:
        """Return the partition value expression, which is the constant "all" for an unpartitioned table."""
        return (
            F.trunc(self.spec.date_column, self.spec.period)
            if self.spec.period
            else F.lit("all")
        )

    def periods(self) -> set[str]:
        """Return the partition values of the latest version. Only external files are scanned."""
        folders = self.version().folders
        external_folders = [folder for folder in folders if folder.period is None]
        managed_periods = {folder.period for folder in folders if folder.period}
        return (
            managed_periods | self.periods_of(self.read(external_folders))
            if external_folders
            else managed_periods
        )

    def periods_of(self, df: DataFrame) -> set[str]:
        """Collect the distinct partition values of `df`."""
        return {
            period
            for (period,) in df.select(self.period().cast("string"))
            .distinct()
            .collect()
        }

    def folders_for(
        self, df: DataFrame, folders: Sequence[Folder] | None = None
    ) -> Sequence[Folder]:
        """Prune folders to those that may contain the dates in `df`. Only distinct partition values are collected."""
        folders = self.version().folders if folders is None else folders
        if not self.spec.period or all(folder.period is None for folder in folders):
            return folders
        return filter_folders_by_period(folders, self.periods_of(df))

    def folders_since(self, since: date | None) -> Sequence[Folder]:
        """Return the latest version's folders that may contain dates on or after `since`; empty if `since` is None."""
        if since is None:
            return []
        cutoff = since.replace(
            month=1 if self.spec.period == "year" else since.month, day=1
        ).isoformat()
        folders = self.version().folders
        return [
            folder
            for folder in folders
            if not (self.spec.period and folder.period and folder.period < cutoff)
        ]

    def typed(self, df: DataFrame) -> DataFrame:
        """Select the table's columns and cast them to its schema."""
        return df.selectExpr(
            *[
                f"CAST({name} AS {dtype}) AS {name}"
                for name, dtype in self.spec.columns.items()
            ]
        )

    def stage(
        self,
        df: DataFrame,
        compact: bool = False,
        gather: bool = True,
        write: str | None = None,
    ) -> list[Folder]:
        """Write `df` to new folders that are invisible to readers until committed with `publish`.

        `gather` rebalances by period to produce large files; disable it if the rows are already clustered or span
        few partitions. `compact` range-partitions the rows so each file covers a narrow key range; this costs an extra
        sampling pass, so use it for rows that come directly from a scan. Calls that share an uncommitted `write` ID
        append to the same folders, and each call returns all of them.
        """
        output_df = self.typed(df).withColumn("period", self.period())
        if compact:
            # Use the input partition ID as a tiebreaker, so rows with the same key can be spread across files.
            with_split_df = output_df.withColumn("split", F.spark_partition_id())
            output_df = with_split_df.repartitionByRange(
                "period", *self.spec.key, "split"
            ).drop("split")
        elif gather and self.spec.period:
            output_df = output_df.hint("rebalance", "period")
        write = write or uuid.uuid4().hex
        output_df.sortWithinPartitions(
            "period", *(self.spec.sort or self.spec.key)
        ).write.parquet(
            f"{self.location}/data/{write}",
            mode="append",
            partitionBy="period",
            compression="zstd",
        )
        return [
            Folder(f"data/{write}/{name}", name.removeprefix("period="), compact)
            for name in self._period_names(write)
        ]

    def publish(self, base: Version, folders: Sequence[Folder]) -> None:
        """Commit `folders` as the next version after `base`. This is a no-op if nothing changed."""
        if base.number and tuple(folders) == base.folders:
            return
        try:
            self._versions.append(
                base.number + 1, [folder._asdict() for folder in folders]
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.spec.name} changed after version {base.number} was read"
            ) from error
        refresh_views(self.spark, self.location)

    def overwrite(
        self, df: DataFrame, compact: bool = False, gather: bool = True
    ) -> DataFrame:
        """Overwrite the whole table and return a DataFrame over the written files."""
        version = self.version()
        folders = self.stage(df, compact, gather)
        self.publish(version, folders)
        return self.read(folders)

    def compact(self) -> None:
        """Compact fragmented partitions into a few sorted files. Partitions that are already compacted are not read."""
        version = self.version()
        folder_counts = Counter(folder.period for folder in version.folders)
        compacted = [
            f
            for f in version.folders
            if f.compact and folder_counts[f.period] + folder_counts[None] == 1
        ]
        self._rewrite(
            version, [folder for folder in version.folders if folder not in compacted]
        )

    def combine_small_writes(self) -> None:
        """Compact a partition's uncompacted folders once they exceed `MAX_LOOSE_FOLDERS`, e.g. from micro-batches."""
        version = self.version()
        uncompacted = [
            folder for folder in version.folders if folder.period and not folder.compact
        ]
        folder_counts = Counter(folder.period for folder in uncompacted)
        self._rewrite(
            version,
            [
                folder
                for folder in uncompacted
                if folder_counts[folder.period] > MAX_LOOSE_FOLDERS
            ],
        )

    def superseded(self) -> list[str]:
        """List the managed folders that are not referenced by the latest version."""
        root = f"{self.location}/data"
        all_paths = [
            f"{root}/{write}/{name}"
            for write in self._files.names(root)
            for name in self._period_names(write)
        ]
        return sorted(set(all_paths) - set(map(self.path_of, self.version().folders)))

    def _rewrite(self, base: Version, folders: Sequence[Folder]) -> None:
        if folders:
            retained = [folder for folder in base.folders if folder not in folders]
            self.publish(base, retained + self.stage(self.read(folders), compact=True))

    def _period_names(self, write: str) -> list[str]:
        return [
            name
            for name in self._files.names(f"{self.location}/data/{write}")
            if name.startswith("period=")
        ]
