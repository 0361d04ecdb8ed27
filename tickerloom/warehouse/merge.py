"""Key-based merges. Each merge is a single atomic, idempotent write.

Keys must not be null. Rows with duplicate keys within a batch are all written; deduplicate the batch first if that is
not wanted. Existing rows are always on the left side of a join, so they are not shuffled as long as the batch is
small enough for Spark to broadcast.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import DataFrame

from tickerloom.operators.joins import (
    clear_output_partitioning,
    with_join_hint,
    join_skewed,
    apply_bloom_filter,
)
from tickerloom.session import materialize
from tickerloom.warehouse.schema import TableSpec
from tickerloom.warehouse.table import Folder, Table, Version, filter_folders_by_period

MAX_REVISION_FOLDERS = 16


class MergeMode(StrEnum):
    """Conflict resolution for keys that exist in both the table and the incoming batch."""

    STORED_WINS = "stored-wins"
    INCOMING_WINS = "incoming-wins"


@dataclass(frozen=True)
class MergeResult:
    """The result of a merge: the folders it `added`, those holding the `kept` rows, and those it `replaced`."""

    table: Table
    added: Sequence[Folder]
    kept: Sequence[Folder]
    replaced: Sequence[Folder] = ()

    def loaded(self) -> DataFrame:
        """Return the incoming rows that were written to the table."""
        return self.table.read(self.added)

    def with_action(self) -> DataFrame:
        """Return all rows with an `action` column: "inserted", "replaced" or "kept"."""
        spec, loaded_df = self.table.spec, self.loaded()
        incoming_df = _join_on_keys(
            loaded_df,
            _semi_join(self.table.read(self.replaced), loaded_df, spec),
            spec,
            "left",
        )
        incoming_df = incoming_df.selectExpr(
            *spec.columns, "IF(found, 'replaced', 'inserted') AS action"
        )
        return (
            self.table.read(self.kept)
            .selectExpr("*", "'kept' AS action")
            .unionByName(incoming_df)
        )

    def with_is_new(self) -> DataFrame:
        """Return all rows with an `is_new` flag for keys that did not exist before the merge."""
        return self.with_action().selectExpr(
            *self.table.spec.columns, "action = 'inserted' AS is_new"
        )


def merge(table: Table, batch_df: DataFrame, mode: MergeMode | str) -> MergeResult:
    """Merge `batch_df` into `table` on the table's key. The batch is evaluated only once."""
    if MergeMode(mode) is MergeMode.INCOMING_WINS:
        return upsert(table, batch_df)
    batch_df = batch_df.select(*table.spec.columns)
    return insert_new_rows(
        table, materialize(batch_df) if table.version().folders else batch_df
    )


def append(table: Table, df: DataFrame, base_version: Version) -> MergeResult:
    """Append rows whose keys are known not to exist in `base_version`."""
    added = table.stage(df)
    table.publish(base_version, [*base_version.folders, *added])
    table.combine_small_writes()
    return MergeResult(table, added, base_version.folders)


def insert_new_rows(table: Table, batch_df: DataFrame) -> MergeResult:
    """Insert rows whose key is not in the table. Reads only the table's key columns and rewrites no existing file.

    Unless the table is empty, the batch is evaluated several times. Use `merge` if it is expensive to compute.
    """
    version = table.version()
    return append(table, find_new_rows(table, batch_df, version), version)


def find_new_rows(table: Table, batch_df: DataFrame, version: Version) -> DataFrame:
    """Return the batch rows whose key is not in the given table version. The batch is evaluated several times."""
    spec = table.spec
    folders = (
        table.folders_for(batch_df, version.folders)
        if spec.date_column in spec.key
        else version.folders
    )
    if not folders:
        return batch_df
    existing_df = table.read(folders)
    if spec.period and all(spec.columns[name] == "string" for name in spec.key):
        # An all-string key can be in any partition, so the full history must be scanned.
        existing_df = apply_bloom_filter(existing_df, batch_df, spec.key)
    return _anti_join(batch_df, _semi_join(existing_df, batch_df, spec), spec)


def append_revisions(
    table: Table, df: DataFrame, deduplicate: Callable[[DataFrame], DataFrame]
) -> None:
    """Append row revisions to a merge-on-read table, whose readers select the current ones with `deduplicate`.

    Outdated revisions stay in place until their partition exceeds `MAX_REVISION_FOLDERS` folders and is rewritten.
    """
    version = table.version()
    folders = [*version.folders, *table.stage(df)]
    folder_counts = Counter(folder.period for folder in folders)
    if to_compact := [
        folder
        for folder in folders
        if folder_counts[folder.period] > MAX_REVISION_FOLDERS
    ]:
        folders = [f for f in folders if f not in to_compact] + table.stage(
            deduplicate(table.read(to_compact))
        )
    table.publish(version, folders)


def upsert(table: Table, batch_df: DataFrame) -> MergeResult:
    """Replace existing rows that match a key in the batch, and insert the remaining batch rows.

    The batch is evaluated once and written directly to the table's new files. Existing partitions are rewritten only
    if they contain a replaced row.
    """
    spec, version = table.spec, table.version()
    added = table.stage(batch_df)
    staged_df, candidates = table.read(added), version.folders if added else ()
    if spec.date_column in spec.key:
        candidates = filter_folders_by_period(
            candidates, {folder.period for folder in added}
        )
        if candidates and all(folder.period for folder in candidates):
            # Rows in new partitions cannot match; the rest are often few enough to avoid shuffling existing rows.
            staged_df = table.read(
                filter_folders_by_period(added, {f.period for f in candidates})
            ).select(*spec.key)
            staged_df = with_join_hint(staged_df, staged_df.count())
    retained, replaced = _rewrite_without_keys(table, version, candidates, staged_df)
    table.publish(version, [*retained, *added])
    table.combine_small_writes()
    return MergeResult(table, added, retained, replaced)


def delete_rows(table: Table, df: DataFrame) -> None:
    """Delete the given rows from the table by key, rewriting only the affected partitions."""
    version = table.version()
    retained, _ = _rewrite_without_keys(
        table, version, table.folders_for(df, version.folders), df
    )
    table.publish(version, retained)


def _rewrite_without_keys(
    table: Table, version: Version, candidates: Sequence[Folder], keys_df: DataFrame
) -> tuple[list[Folder], Sequence[Folder]]:
    """Rewrite the affected `candidates` folders without the rows that match `keys_df`.

    All matching rows must be in `candidates`. Return the folders holding the version's remaining rows, and the
    folders that were replaced.
    """
    spec = table.spec
    replaced = (
        table.folders_for(_semi_join(table.read(candidates), keys_df, spec), candidates)
        if candidates
        else ()
    )
    retained = [folder for folder in version.folders if folder not in replaced]
    if replaced:
        has_external_files = any(folder.period is None for folder in replaced)
        retained += table.stage(
            _anti_join(table.read(replaced), keys_df, spec), gather=has_external_files
        )
    return retained, replaced


def _semi_join(left_df: DataFrame, right_df: DataFrame, spec: TableSpec) -> DataFrame:
    return _join_on_keys(left_df, right_df, spec, "left_semi")


def _anti_join(left_df: DataFrame, right_df: DataFrame, spec: TableSpec) -> DataFrame:
    return _join_on_keys(left_df, right_df, spec, "left_anti")


def _join_on_keys(
    left_df: DataFrame, right_df: DataFrame, spec: TableSpec, how: str
) -> DataFrame:
    """Join to the keys of `right_df`, flagged as `found` and deduplicated if the table allows duplicate keys."""
    keys_df = right_df.selectExpr(*spec.key, "true AS found")
    if spec.repeats_keys:
        return join_skewed(
            left_df, clear_output_partitioning(keys_df).distinct(), list(spec.key), how
        )
    return left_df.join(keys_df, list(spec.key), how)
