"""Change detection for a job's tables since its last run.

Data folders are immutable, so a job only needs to bookmark the folders it has processed. All later changes are in
the folders added or removed since then, which avoids scanning the full history.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.operators.joins import broadcast_if_small
from tickerloom.warehouse.files import HadoopFiles, Journal
from tickerloom.warehouse.schema import TableSpec
from tickerloom.warehouse.store import Warehouse
from tickerloom.warehouse.table import Folder, Table


@dataclass(frozen=True)
class TableChange:
    """The diff between a table's bookmarked folders (`before`, None without a bookmark) and its current ones."""

    table: Table
    before: Sequence[Folder] | None
    now: Sequence[Folder]

    @property
    def added(self) -> list[Folder]:
        previous = set(self.before or ())
        return [folder for folder in self.now if folder not in previous]

    @property
    def removed(self) -> list[Folder]:
        current = set(self.now)
        return [folder for folder in self.before or () if folder not in current]

    @property
    def happened(self) -> bool:
        return self.before is None or set(self.before) != set(self.now)

    def is_traceable(self) -> bool:
        """Return whether `rows` can compute the diff: a bookmark exists and retention has not deleted its folders."""
        files = HadoopFiles(self.table.spark)
        return self.before is not None and all(
            files.exists(self.table.path_of(folder)) for folder in self.removed
        )

    def rows(self) -> DataFrame:
        """Return the inserted and deleted rows, excluding rows that were only moved, e.g. by compaction."""
        added_df = self.table.read(self.added)
        return (
            differing_rows(self.table.read(self.removed), added_df)
            if self.removed
            else added_df
        )

    def symbols(self) -> DataFrame:
        """Return the distinct `symbol` values of the changed rows, without shuffling the rows themselves."""
        return find_differing_groups(
            self.table.read(self.removed), self.table.read(self.added), "symbol"
        )

    def first_days(self) -> DataFrame:
        """Return each changed `symbol` with the earliest date among its changed rows, as `since`.

        Only each symbol's earliest changed partition is compared row by row.
        """
        removed_df, changed_df = self.table.read(self.removed), self.table.read(
            self.added
        )
        if self.removed:
            dfs = [
                df.withColumn("period", self.table.period())
                for df in (removed_df, changed_df)
            ]
            changed_periods_df = find_differing_groups(*dfs, "symbol", "period")
            earliest_df = broadcast_if_small(
                changed_periods_df.groupBy("symbol").agg(
                    F.min("period").alias("period")
                )
            )
            changed_df = differing_rows(
                *(df.join(earliest_df, ["symbol", "period"], "left_semi") for df in dfs)
            )
        return changed_df.groupBy("symbol").agg(
            F.min(self.table.spec.date_column).alias("since")
        )


class Bookmark:
    """A checkpoint of the folders that the job `name` had processed as of its last successful run."""

    def __init__(self, warehouse: Warehouse, name: str):
        self._warehouse = warehouse
        self._journal = Journal(
            warehouse.spark, f"{warehouse.location}/_bookmarks/{name}"
        )
        self._number, record = self._journal.latest()
        self._folders = {
            table: [Folder(*folder) for folder in folders]
            for table, folders in (record or {}).items()
        }

    def change_of(self, spec: TableSpec) -> TableChange:
        table = self._warehouse.table(spec)
        return TableChange(table, self._folders.get(spec.name), table.version().folders)

    def move(self, folders_by_table: Mapping[str, Sequence[Folder]]) -> None:
        """Record each table's processed folders. Call this last, so a failed job sees the same changes on retry."""
        if {
            table: list(folders) for table, folders in folders_by_table.items()
        } != self._folders:
            self._journal.append(self._number + 1, folders_by_table)


def differing_rows(these: DataFrame, those: DataFrame) -> DataFrame:
    """Return the distinct rows whose occurrence counts differ between the two DataFrames."""
    signed_df = these.withColumn("_side", F.lit(1)).unionByName(
        those.withColumn("_side", F.lit(-1))
    )
    return (
        signed_df.groupBy(*these.columns)
        .agg(F.sum("_side").alias("_side"))
        .where("_side != 0")
        .drop("_side")
    )


def find_differing_groups(
    these: DataFrame, those: DataFrame, *group_cols: str
) -> DataFrame:
    """Return the `group_cols` values of groups whose rows differ between the two DataFrames, counting duplicates.

    Groups are compared by row count and a 128-bit fingerprint. Both are sums that are partially aggregated map-side,
    so the input rows are not shuffled.
    """
    signed_df = these.withColumn("_side", F.lit(1)).unionByName(
        those.withColumn("_side", F.lit(-1))
    )
    # xxhash64 skips nulls, so without the null flags a value could move to an adjacent column and hash the same.
    hash_inputs = [expr for name in these.columns for expr in (F.isnull(name), name)]
    hashes = {f"_hash{seed}": F.xxhash64(F.lit(seed), *hash_inputs) for seed in (1, 2)}
    terms = [F.lit(1), *(half for name in hashes for half in _split_int64(name))]
    deltas = F.array(*(F.sum(term * F.col("_side")) for term in terms)).alias(
        "_balances"
    )
    deltas_df = signed_df.withColumns(hashes).groupBy(*group_cols).agg(deltas)
    return deltas_df.where(F.exists("_balances", lambda delta: delta != 0)).select(
        *group_cols
    )


def _split_int64(col_name: str) -> tuple[Column, Column]:
    """Split a 64-bit column into signed high and low 32-bit halves, so billions can be summed without overflow."""
    return F.shiftright(col_name, 32), F.shiftright(F.shiftleft(col_name, 32), 32)
