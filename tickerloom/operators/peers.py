"""Exact top-N peers by correlation.

An exact result requires comparing all pairs of series in a sector, but the full set of pairs is never materialised as
rows. Each sector, however large, is split into blocks of bounded size. Each task compares two blocks (a tile) in
chunks using matrix products, and emits only each symbol's local top peers, from which the global top N are selected.

A series is shuffled once per block of its sector: once up to 10,000 symbols, and eight times for 80,000. Compute
cost remains quadratic in the sector's size.
"""

from __future__ import annotations

from itertools import combinations_with_replacement, product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.series import VARIANCE_EPSILON
from tickerloom.operators.joins import join_skewed
from tickerloom.operators.rows import top_n_per_key
from tickerloom.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Guards against catastrophic cancellation: a pair is recomputed directly if subtracting the mean leaves less than
# this fraction of a sum of squares.
CANCELLATION_LIMIT = 1e-5

PEER_SCHEMA = (
    "symbol string, peer string, sector string, common_days bigint, correlation double"
)


def find_top_correlated_peers(
    returns: DataFrame,
    sectors: DataFrame,
    top_n: int = 5,
    min_days: int = 60,
    block_size: int = 10_000,
    piece_size: int = 1000,
) -> DataFrame:
    """Return each symbol's `top_n` most correlated peers in its sector, over at least `min_days` common dates.

    A task holds the series of two blocks in memory, so lower `block_size` for histories that span decades.
    """
    block_counts = sectors.groupBy("sector").agg(
        F.expr(f"int(ceil(count(*) / {block_size})) AS blocks")
    )
    members = join_skewed(sectors, block_counts, "sector")
    members = members.selectExpr("*", "int(pmod(xxhash64(symbol), blocks)) AS block")
    series = (
        returns.groupBy("symbol")
        .agg(
            F.expr(
                "collect_list(struct(unix_date(date) AS day, daily_return)) AS points"
            )
        )
        .where(f"size(points) >= {min_days}")
        .selectExpr("symbol", "points.day AS days", "points.daily_return AS returns")
    )
    tiles = (
        series.join(members, "symbol")
        .selectExpr("*", "explode(sequence(0, blocks - 1)) AS other")
        .selectExpr(
            "*",
            "least(block, other) AS low_block",
            "greatest(block, other) AS high_block",
        )
    )

    def process_tile(tile):
        return _top_peers_in_tile(tile, top_n, min_days, piece_size)

    candidates = tiles.groupBy("sector", "low_block", "high_block").applyInPandas(
        process_tile, PEER_SCHEMA
    )
    top_peers = top_n_per_key(
        candidates, ["symbol"], [F.desc("correlation"), "peer"], top_n
    )
    return top_peers.select(
        "symbol", "place", "peer", "sector", "common_days", "correlation"
    )


def _top_peers_in_tile(
    tile: pd.DataFrame, top_n: int, min_days: int, piece_size: int
) -> pd.DataFrame:
    """Return each symbol's top peers in the tile's other block, or in its own block for a diagonal tile."""
    blocks = [
        [
            block.iloc[start : start + piece_size]
            for start in range(0, len(block), piece_size)
        ]
        for _, block in tile.sort_values("symbol").groupby("block")
    ]
    if (tile["low_block"] == tile["high_block"]).all():
        chunk_pairs = combinations_with_replacement(blocks[0], 2)
    elif len(blocks) == 2:
        chunk_pairs = product(*blocks)
    else:
        return pd.DataFrame()
    candidates = pd.concat(
        [
            peers
            for pair in chunk_pairs
            for peers in _top_peers_in_chunks(*pair, top_n, min_days)
        ]
    )
    ranked = candidates.sort_values(["correlation", "peer"], ascending=[False, True])
    return ranked.groupby("symbol").head(top_n).assign(sector=tile["sector"].iloc[0])


def _top_peers_in_chunks(
    left: pd.DataFrame, right: pd.DataFrame, top_n: int, min_days: int
) -> list[pd.DataFrame]:
    left_symbols = left["symbol"].to_numpy()
    right_symbols = right["symbol"].to_numpy()
    matrix = _as_matrix(left if left is right else pd.concat([left, right]))
    common_days, correlations = _correlate(
        matrix[: len(left)], matrix[-len(right) :], min_days
    )
    if left is not right:
        return [
            _select_top_peers(
                left_symbols, right_symbols, common_days, correlations, top_n
            ),
            _select_top_peers(
                right_symbols, left_symbols, common_days.T, correlations.T, top_n
            ),
        ]
    correlations = np.minimum(correlations, correlations.T)
    np.fill_diagonal(correlations, -np.inf)
    return [
        _select_top_peers(left_symbols, left_symbols, common_days, correlations, top_n)
    ]


def _as_matrix(series: pd.DataFrame) -> np.ndarray:
    """Build a symbol-by-date matrix of returns, with NaN for missing values.

    Dates that occur for only one symbol are dropped, since no pair can share them.
    """
    _, date_index, symbol_counts = np.unique(
        np.concatenate(series["days"].to_numpy()),
        return_inverse=True,
        return_counts=True,
    )
    rows = np.repeat(np.arange(len(series)), series["days"].map(len))
    columns = np.cumsum(symbol_counts > 1)[date_index] - 1
    is_shared = symbol_counts[date_index] > 1
    matrix = np.full((len(series), max((symbol_counts > 1).sum(), 1)), np.nan)
    matrix[rows[is_shared], columns[is_shared]] = np.concatenate(
        series["returns"].to_numpy()
    )[is_shared]
    return matrix


def _centre_on_median(matrix: np.ndarray) -> np.ndarray:
    """Subtract each row's median and fill NaN with 0. A mostly constant row becomes mostly exact zeros."""
    masked = np.ma.masked_invalid(matrix)
    return (masked - np.ma.median(masked, axis=1, keepdims=True)).filled(0)


def _correlate(
    left: np.ndarray, right: np.ndarray, min_days: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the common date count and Pearson correlation (-inf if undefined) for each pair of left and right rows."""
    has_x = (~np.isnan(left)).astype(float)
    has_y = (~np.isnan(right)).astype(float)
    x = _centre_on_median(left)
    y = _centre_on_median(right)
    common_days = has_x @ has_y.T
    sum_x = x @ has_y.T
    sum_y = has_x @ y.T
    sum_xx = x**2 @ has_y.T
    sum_yy = has_x @ (y**2).T
    divisor = np.maximum(common_days, 1)
    centred_xx = sum_xx - sum_x**2 / divisor
    centred_yy = sum_yy - sum_y**2 / divisor
    centred_xy = x @ y.T - sum_x * sum_y / divisor

    is_imprecise = (centred_xx < CANCELLATION_LIMIT * sum_xx) | (
        centred_yy < CANCELLATION_LIMIT * sum_yy
    )
    for i, j in np.argwhere(is_imprecise & (common_days >= min_days)):
        is_common = has_x[i] * has_y[j] > 0
        dx = left[i, is_common] - left[i, is_common].mean()
        dy = right[j, is_common] - right[j, is_common].mean()
        centred_xx[i, j], centred_yy[i, j], centred_xy[i, j] = dx @ dx, dy @ dy, dx @ dy

    is_defined = (common_days >= min_days) & (
        np.minimum(centred_xx, centred_yy) >= VARIANCE_EPSILON * (common_days - 1)
    )
    correlations = np.full(common_days.shape, -np.inf)
    correlations[is_defined] = np.clip(
        centred_xy[is_defined]
        / np.sqrt(centred_xx[is_defined] * centred_yy[is_defined]),
        -1,
        1,
    )
    return common_days.astype(np.int64), correlations


def _select_top_peers(
    symbols: np.ndarray,
    peers: np.ndarray,
    common_days: np.ndarray,
    correlations: np.ndarray,
    top_n: int,
) -> pd.DataFrame:
    """Select each symbol's `top_n` peers. `peers` is sorted, so a stable sort breaks ties by ascending peer symbol."""
    top_indices = np.argsort(-correlations, axis=1, kind="stable")[:, :top_n]
    rows = np.repeat(np.arange(len(symbols)), top_indices.shape[1])
    columns = top_indices.ravel()
    top_peers = pd.DataFrame(
        {
            "symbol": symbols[rows],
            "peer": peers[columns],
            "common_days": common_days[rows, columns],
            "correlation": correlations[rows, columns],
        }
    )
    return top_peers[np.isfinite(top_peers["correlation"])]
