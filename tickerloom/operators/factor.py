"""First principal component of a date-by-symbol matrix.

The number of symbols grows with the data but the number of dates does not, so the eigenproblem is solved in the date
dimension. Each task multiplies its symbols by a basis of date vectors, Spark sums the partial products, and only the
sum is collected to the driver. For up to about four years of trading days the basis is complete and one iteration is
exact. Longer histories use a basis of the same bounded size and refine it by subspace iteration.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.operators.batches import map_histories
from tickerloom.operators.joins import join_calendar
from tickerloom.session import materialize

BASIS_CELLS = 2**20
TOLERANCE = 1e-11
MAX_ITERATIONS = 500


def compute_leading_factor(
    entries: DataFrame, basis_cells: int = BASIS_CELLS
) -> DataFrame:
    """Compute each symbol's `loading` in the leading right singular vector, and that component's `explained_share`.

    `entries` has `symbol`, `date` and `value`; missing entries are 0. The loadings are signed to have a sum >= 0.
    """
    entries = materialize(
        entries.selectExpr("symbol", "unix_date(date) AS date", "value")
    )
    daily_totals = sorted(
        entries.groupBy("date")
        .agg(F.sum("value"), F.expr("sum(value * value)"))
        .collect()
    )
    if not daily_totals:
        return entries.selectExpr(
            "symbol", "value AS loading", "value AS explained_share"
        )
    days, sums, sums_of_squares = map(np.array, zip(*daily_totals))

    eigenvalue, factor = _leading_eigenpair(entries, days, basis_cells)
    weights = pa.table(
        {
            "date": days,
            "weight": factor * np.copysign(1 / np.sqrt(eigenvalue), factor @ sums),
        }
    )
    return (
        join_calendar(entries, entries.sparkSession.createDataFrame(weights))
        .groupBy("symbol")
        .agg(F.expr("sum(value * weight) AS loading"))
        .withColumn("explained_share", F.lit(float(eigenvalue / sums_of_squares.sum())))
    )


def _leading_eigenpair(
    entries: DataFrame, days: np.ndarray, basis_cells: int
) -> tuple[float, np.ndarray]:
    """Return the largest eigenvalue of the date-by-date Gram matrix and its eigenvector."""
    num_vectors = int(np.clip(basis_cells // len(days), 1, len(days)))
    product = np.random.default_rng(0).standard_normal((len(days), num_vectors))
    for _ in range(MAX_ITERATIONS):
        basis = np.linalg.qr(product).Q
        product = _multiply_gram_matrix(entries, days, basis)
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ product)
        eigenvalue = eigenvalues[-1]
        coefficients = eigenvectors[:, -1]
        if (
            np.linalg.norm((product - eigenvalue * basis) @ coefficients)
            <= TOLERANCE * eigenvalue
        ):
            return eigenvalue, basis @ coefficients
    raise ArithmeticError(
        f"The leading direction did not settle in {MAX_ITERATIONS} passes; allow a larger basis."
    )


def _multiply_gram_matrix(
    entries: DataFrame, days: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Multiply the date-by-date Gram matrix by `basis` without materialising the Gram matrix."""

    def multiply_partition(batches):
        product = np.zeros(basis.shape)
        for batch in batches:
            columns, symbols = pd.factorize(batch["symbol"])
            rows, day_indexes = pd.factorize(np.searchsorted(days, batch["date"]))
            block = np.zeros((len(day_indexes), len(symbols)))
            block[rows, columns] = batch["value"]
            product[day_indexes] += block @ (block.T @ basis[day_indexes])
        nonzero_indexes = np.flatnonzero(product)
        yield pd.DataFrame(
            {"cell": nonzero_indexes, "value": product.flat[nonzero_indexes]}
        )

    summed = (
        map_histories(entries, multiply_partition, "cell int, value double")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    return np.bincount(summed[0].to_numpy(), summed[1].to_numpy(), basis.size).reshape(
        basis.shape
    )
