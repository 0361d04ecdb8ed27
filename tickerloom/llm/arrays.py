"""Small helpers for tasks that work on Arrow batches with NumPy."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from tickerloom.session import pickle_module_by_value

pickle_module_by_value(__name__)

ROWS_PER_CHUNK = 256


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of the batches, of which only a few are Python objects at any time."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_PER_CHUNK):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(start, ROWS_PER_CHUNK).columns
                )
            )


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first index and the length of each run of consecutive rows that are equal in all columns."""
    opens = np.zeros(len(columns[0]), bool)
    opens[:1] = True
    for column in columns:
        opens[1:] |= column[1:] != column[:-1]
    firsts = np.flatnonzero(opens)
    return firsts, np.diff(firsts, append=len(opens))


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For `counts[i]` items of every i in turn: the i of each item, and its number from 0 among those of its i."""
    owners = np.repeat(np.arange(len(counts)), counts)
    return owners, np.arange(len(owners)) - (np.cumsum(counts) - counts)[owners]
