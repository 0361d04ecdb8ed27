"""Rolling statistics over long windows of a symbol's time series.

Spark re-evaluates a sliding frame for each row, at a cost that grows with its length. These operators get the same
results from running aggregates and short frames, within the same single shuffle by symbol.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame


def with_trailing_extremes(df: DataFrame, column: str, days: int) -> DataFrame:
    """Add `trailing_high` and `trailing_low`: the symbol's max and min of `column` in the `days` days before each row.

    With dates bucketed into blocks of `days` days, the window is a prefix of the row's block plus a suffix of the
    previous block, and both are running aggregates. To compute the suffix, each row is duplicated into the next block.
    """
    prefix_window = "(PARTITION BY symbol, _block ORDER BY _day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    suffix_window = "(PARTITION BY symbol, _block ORDER BY _day DESC, _echo DESC ROWS UNBOUNDED PRECEDING)"
    return (
        df.selectExpr(
            "*",
            f"floor(unix_date(date) / {days}) AS _block",
            f"pmod(unix_date(date), {days}) AS _day",
        )
        .selectExpr(
            "*",
            f"max({column}) OVER {prefix_window} AS _high",
            f"min({column}) OVER {prefix_window} AS _low",
        )
        .selectExpr(
            *df.columns,
            "_day",
            "_high",
            "_low",
            "stack(2, _block, false, _block + 1, true) AS (_block, _echo)",
        )
        .selectExpr(
            *df.columns,
            "_echo",
            f"greatest(_high, max(IF(_echo, {column}, NULL)) OVER {suffix_window}) AS trailing_high",
            f"least(_low, min(IF(_echo, {column}, NULL)) OVER {suffix_window}) AS trailing_low",
        )
        .where("NOT _echo")
        .drop("_echo")
    )


def rolling_co_moments(df: DataFrame, x: str, y: str, window_size: int) -> DataFrame:
    """Compute rolling `x_mean`, `y_mean`, `x_variance`, `y_variance` and `covariance` over `window_size` rows.

    Each full window is reported at its last date. The window is split into equal chunks, and its variance is the mean
    within-chunk variance plus the variance of the chunk means. This avoids the precision loss of subtracting running
    sums.
    """
    chunk_size = max(
        divisor
        for divisor in range(1, math.isqrt(window_size) + 1)
        if window_size % divisor == 0
    )
    window_spec = "PARTITION BY symbol ORDER BY date"
    frame = f"OVER ({window_spec} ROWS {chunk_size - 1} PRECEDING)"
    chunk_stats_sql = (
        f"struct(avg({x}) {frame} AS x, avg({y}) {frame} AS y, var_pop({x}) {frame} AS xx, "
        f"var_pop({y}) {frame} AS yy, covar_pop({x}, {y}) {frame} AS xy)"
    )
    chunk_lags = {f"piece_{lag}": lag for lag in range(0, window_size, chunk_size)}

    def mean_sql(template: str) -> str:
        return f"({' + '.join(template.format(piece=name) for name in chunk_lags)}) / {len(chunk_lags)}"

    def sample_moment_sql(a: str, b: str) -> str:
        between_chunks = f"({{piece}}.{a} - {a}_mean) * ({{piece}}.{b} - {b}_mean)"
        return f"{mean_sql(f'{{piece}}.{a}{b} + {between_chunks}')} * {window_size} / {window_size - 1}"

    return (
        df.selectExpr(
            "symbol",
            "date",
            f"{chunk_stats_sql} AS piece",
            f"row_number() OVER ({window_spec}) AS number",
        )
        .selectExpr(
            "*",
            *[
                f"lag(piece, {lag}) OVER ({window_spec}) AS {name}"
                for name, lag in chunk_lags.items()
            ],
        )
        .where(f"number >= {window_size}")
        .selectExpr(
            "symbol",
            "date",
            f"{mean_sql('{piece}.x')} AS x_mean",
            f"{mean_sql('{piece}.y')} AS y_mean",
            f"{sample_moment_sql('x', 'x')} AS x_variance",
            f"{sample_moment_sql('y', 'y')} AS y_variance",
            f"{sample_moment_sql('x', 'y')} AS covariance",
        )
    )
