"""Window specs and statistical expressions for per-symbol daily time series.

A symbol has at most one bar per day, so window partitions are bounded by the number of calendar days, regardless of
table size or skew. All windows share the same partitioning, so any number of them requires only one shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

# A sample variance below this threshold is treated as floating-point noise in a constant series.
VARIANCE_EPSILON = 1e-18


def symbol_date_window() -> WindowSpec:
    """Return a window partitioned by symbol and ordered by ascending date."""
    return Window.partitionBy("symbol").orderBy("date")


def rolling_window(window_size: int) -> WindowSpec:
    """Return a per-symbol trailing window of `window_size` rows, including the current row."""
    return symbol_date_window().rowsBetween(1 - window_size, Window.currentRow)


def expanding_window() -> WindowSpec:
    """Return a per-symbol window covering the current row and all preceding rows."""
    return symbol_date_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def growth(value: Column | str, base: Column | str) -> Column:
    """Compute the growth rate `value / base - 1`; null if either input is null or `base` is zero."""
    return F.try_divide(value, base) - 1


def close_to_close_return() -> Column:
    """Compute the unrounded return relative to the symbol's previous close."""
    return growth("close_price", F.lag("close_price").over(symbol_date_window()))


def co_moments(x: str, y: str) -> list[Column]:
    """Return the sample variance and covariance aggregates used by `slope` and `correlation`."""
    return [
        F.var_samp(x).alias("x_variance"),
        F.var_samp(y).alias("y_variance"),
        F.covar_samp(x, y).alias("covariance"),
    ]


def slope() -> Column:
    """Compute the least-squares slope of y on x from `co_moments`; null if x is constant."""
    return F.expr(
        f"CASE WHEN x_variance >= {VARIANCE_EPSILON} THEN covariance / x_variance END"
    )


def correlation() -> Column:
    """Compute the Pearson correlation from `co_moments`; null if either series is constant."""
    return F.expr(
        f"CASE WHEN least(x_variance, y_variance) >= {VARIANCE_EPSILON} "
        "THEN covariance / sqrt(x_variance * y_variance) END"
    )
