"""Batch processing of daily series in pandas and NumPy, for recurrences and matrix products windows cannot express."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

from tickerloom.session import pickle_module_by_value

pickle_module_by_value(__name__)


def map_histories(
    df: DataFrame,
    func: Callable[[Iterator[pd.DataFrame]], Iterable[pd.DataFrame]],
    schema: str,
) -> DataFrame:
    """Apply `func` like `mapInPandas`, but to batches of complete symbol histories sorted by symbol and date.

    Each batch contains many symbols, which is far cheaper than one Python call per symbol.
    """
    sorted_df = df.repartition("symbol").sortWithinPartitions("symbol", "date")
    return sorted_df.mapInPandas(
        lambda batches: func(_rebatch_by_symbol(batches)), schema
    )


def _rebatch_by_symbol(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Align batches to symbol boundaries by buffering the last symbol, which may continue in the next batch."""
    carryover = None
    for batch in batches:
        pdf = pd.concat([carryover, batch], ignore_index=True)
        is_last_symbol = pdf["symbol"] == pdf["symbol"].iloc[-1]
        carryover = pdf[is_last_symbol]
        if not is_last_symbol.all():
            yield pdf[~is_last_symbol]
    if carryover is not None:
        yield carryover
