"""Helpers for injecting job failures and comparing warehouse contents."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_rows, collect_sorted_rows
from tickerloom.warehouse.schema import TableSpec
from tickerloom.warehouse.store import Warehouse
from tickerloom.warehouse.table import Table


@contextmanager
def stopping_at(
    table_name: str, raises: str = "stopped by the test"
) -> Iterator[pytest.ExceptionInfo]:
    """Inject a failure between writing and publishing a table's files, and assert that the enclosed job raises."""
    original_publish = Table.publish

    def publish_or_fail(table, base, folders):
        if table.spec.name == table_name and folders:
            raise InterruptedError("stopped by the test")
        original_publish(table, base, folders)

    with mock.patch.object(Table, "publish", publish_or_fail), pytest.raises(
        Exception, match=raises
    ) as exc_info:
        yield exc_info


def read_warehouse_contents(warehouse: Warehouse) -> dict[str, list[tuple]]:
    """Read the rows of every non-empty table without using Spark."""
    rows_by_table = {}
    for table_dir in Path(urlparse(warehouse.location).path).iterdir():
        table = warehouse.table(TableSpec(table_dir.name, {}, key=()))
        for folder in table.version().folders:
            arrow_table = pq.read_table(
                urlparse(table.path_of(folder)).path, partitioning=None
            )
            rows_by_table.setdefault(table_dir.name, []).extend(
                collect_sorted_rows(arrow_table)
            )
    return rows_by_table


def assert_same_contents(
    warehouse: Warehouse, expected: dict[str, list[tuple]]
) -> None:
    actual = read_warehouse_contents(warehouse)
    assert actual.keys() == expected.keys()
    for name, rows in actual.items():
        assert_same_rows(rows, expected[name])
