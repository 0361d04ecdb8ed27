"""Long-only minimum-variance portfolio optimisation without materializing a covariance matrix.

Correlations are shrunk halfway to zero, so with each symbol's centred returns normalised to a unit vector u, the
covariance is D (I + U U') D / 2, where D is the diagonal matrix of volatilities. The number of symbols grows with the
data while the number of dates does not, so the problem is solved through its dual, which has one variable per date:

    minimise over y:  |y|^2 + |x|^2,  where x = max(0, 1 / volatility - u . y) for each symbol.

At the minimum, x / volatility is proportional to the optimal weights. Each Newton iteration is one Spark pass that
sums the per-symbol terms, and the dual objective bounds the optimality gap of the current weights. The Hessian is
projected onto a basis of bounded size, built from the most recent gradients; that basis spans the full space for up
to about four years of trading days.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.functions.series import VARIANCE_EPSILON
from tickerloom.operators.returns import compute_returns
from tickerloom.session import materialize, pickle_module_by_value
from tickerloom.sources.tables import read_table

pickle_module_by_value(__name__)

BASIS_CELLS = 2**20
BLOCK_CELLS = 2**22
# Relative tolerance on how far the portfolio variance may exceed the true minimum.
TOLERANCE = 1e-5
MAX_ITERATIONS = 500


class _DualTotals(NamedTuple):
    """Sums over all symbols at a given y: x / volatility, x squared, x u, and u u' (in the basis, where x > 0)."""

    invested: float
    own_risk: float
    exposure: np.ndarray
    curvature: np.ndarray

    @property
    def variance(self) -> float:
        return (
            (self.own_risk + self.exposure @ self.exposure) / (2 * self.invested**2)
            if self.invested
            else np.inf
        )


def compute_min_variance_weights(
    returns: DataFrame, min_returns: int = 60, basis_cells: int = BASIS_CELLS
) -> DataFrame:
    """Compute `volatility`, `weight` and `portfolio_volatility` for each symbol.

    Symbols with fewer than `min_returns` returns or with near-zero volatility are excluded.
    """
    series = materialize(
        returns.groupBy("symbol")
        .agg(
            F.stddev_samp("daily_return").alias("volatility"),
            F.expr(
                "collect_list(struct(unix_date(date) AS day, daily_return)) AS points"
            ),
        )
        .where(
            f"size(points) >= {min_returns} AND volatility > sqrt({VARIANCE_EPSILON})"
        )
        .selectExpr(
            "symbol",
            "volatility",
            "points.day AS days",
            "points.daily_return AS returns",
        )
    )
    days = np.sort(series.select(F.explode("days")).distinct().toArrow()[0].to_numpy())
    if not days.size:
        return series.selectExpr(
            "symbol",
            "volatility",
            "volatility AS weight",
            "volatility AS portfolio_volatility",
        )
    y, totals = _solve_dual(series, days, basis_cells)
    total_weight = totals.invested

    def compute_weights(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, inv_volatility, unit_vectors in _iter_series_blocks(batches, days):
            weights = (
                np.maximum(inv_volatility - unit_vectors @ y, 0)
                * inv_volatility
                / total_weight
            )
            yield block.select(["symbol", "volatility"]).append_column(
                "weight", pa.array(weights)
            )

    weights_df = series.mapInArrow(
        compute_weights, "symbol string, volatility double, weight double"
    )
    return weights_df.withColumn(
        "portfolio_volatility", F.lit(float(np.sqrt(totals.variance)))
    )


def _solve_dual(
    series: DataFrame, days: np.ndarray, basis_cells: int
) -> tuple[np.ndarray, _DualTotals]:
    """Solve the dual problem with Newton's method, halving the step whenever the objective increases."""
    basis_size = min(max(basis_cells // len(days), 2), len(days))
    basis = np.eye(len(days), basis_size)
    y = best_y = np.zeros(len(days))
    best_objective = np.inf
    for _ in range(MAX_ITERATIONS):
        totals = _sum_dual_terms(series, days, y, basis)
        objective = y @ y + totals.own_risk
        if 2 * objective * totals.variance <= 1 + TOLERANCE:
            return y, totals
        if objective > best_objective * (1 + 1e-12):
            y = (y + best_y) / 2
            continue
        best_y = y
        best_objective = objective
        gradient = y - totals.exposure
        y = y - basis @ np.linalg.solve(
            np.eye(basis_size) + totals.curvature, basis.T @ gradient
        )
        residual = gradient - basis @ (basis.T @ gradient)
        if np.linalg.norm(residual) > np.linalg.norm(gradient) / 10:
            basis = np.linalg.qr(np.column_stack([residual, basis[:, :-1]])).Q
    raise ArithmeticError(
        f"The weights did not settle in {MAX_ITERATIONS} passes; allow a larger basis."
    )


def _sum_dual_terms(
    series: DataFrame, days: np.ndarray, y: np.ndarray, basis: np.ndarray
) -> _DualTotals:
    basis_size = basis.shape[1]
    num_cells = 2 + len(days) + basis_size**2

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(num_cells)
        for _, inv_volatility, unit_vectors in _iter_series_blocks(batches, days):
            x = np.maximum(inv_volatility - unit_vectors @ y, 0)
            projected = unit_vectors[x > 0] @ basis
            sums += np.concatenate(
                [
                    [inv_volatility @ x, x @ x],
                    x @ unit_vectors,
                    (projected.T @ projected).ravel(),
                ]
            )
        nonzero_indices = np.flatnonzero(sums)
        yield pa.record_batch({"cell": nonzero_indices, "value": sums[nonzero_indices]})

    cell_sums = (
        series.mapInArrow(sum_partition, "cell bigint, value double")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    flat = np.bincount(cell_sums[0].to_numpy(), cell_sums[1].to_numpy(), num_cells)
    return _DualTotals(
        flat[0],
        flat[1],
        flat[2 : 2 + len(days)],
        flat[2 + len(days) :].reshape(basis_size, basis_size),
    )


def _iter_series_blocks(
    batches: Iterable[pa.RecordBatch], days: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield each block of series with its inverse volatilities and unit vectors (0 on days with no return)."""
    size = 1 + BLOCK_CELLS // len(days)
    for block in (
        batch.slice(start, size)
        for batch in batches
        for start in range(0, batch.num_rows, size)
    ):
        counts = block["returns"].value_lengths().to_numpy()
        returns = block["returns"].flatten().to_numpy()
        row_idx = np.repeat(np.arange(block.num_rows), counts)
        centred = np.zeros((block.num_rows, len(days)))
        col_idx = np.searchsorted(days, block["days"].flatten().to_numpy())
        centred[row_idx, col_idx] = (
            returns - (np.bincount(row_idx, returns) / counts)[row_idx]
        )
        yield block, 1 / block["volatility"].to_numpy(), centred / np.linalg.norm(
            centred, axis=1, keepdims=True
        )


def minimum_variance_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute long-only minimum-variance portfolio weights across all stocks, using correlation shrinkage."""
    return compute_min_variance_weights(
        compute_returns(read_table(spark, data_dir, "stock_prices"))
    )
