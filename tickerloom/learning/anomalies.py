"""Anomaly detection for bars that pass the rule-based quality checks but are outliers for their symbol.

Each symbol's baseline is the median and median absolute deviation (MAD) of its log returns, both of which are robust
to the outliers being detected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerloom.functions.series import symbol_date_window
from tickerloom.operators.joins import join_as_of
from tickerloom.operators.returns import filter_valid_bars
from tickerloom.quality.checks import BAR_VIOLATION_CONDITIONS
from tickerloom.sources.tables import read_table

# An anomaly must exceed both thresholds: the robust z-score and the absolute distance from the median log return.
ANOMALY_SCORE_THRESHOLD = 8
ANOMALY_MOVE_THRESHOLD = 0.15

# Scale factor from MAD to standard deviation for a normal distribution, and a floor for prices that rarely move.
MAD_TO_STDDEV = 1.4826
MIN_STDDEV = 0.002

# Common split ratios (new shares per old share); reverse splits are their reciprocals.
SPLIT_RATIOS = (
    5 / 4,
    4 / 3,
    3 / 2,
    2,
    5 / 2,
    3,
    4,
    5,
    6,
    7,
    8,
    9,
    10,
    12,
    15,
    20,
    25,
    30,
    40,
    50,
    100,
)
SPLIT_TOLERANCE = 0.1

# Number of bars needed to confirm a price level. Volume is noisier, so it uses a longer window.
PERSISTENCE_BARS = 5
VOLUME_BARS = 20


def score_bars(prices: DataFrame) -> DataFrame:
    """Return each valid bar's `anomaly_score` (a robust z-score), `verdict` and, for splits, `split_ratio`.

    Anomalous closes are classified by the first matching rule:

    - "bad_print": the close is far from both the preceding and following price levels, or from its high-low range;
    - "unconfirmed": there are too few preceding or following bars to classify it;
    - "split": the price gaps overnight by a common split ratio, the new level persists, and volume moves inversely;
    - "jump": any other anomalous move, such as a crash.

    All other bars are "normal". Bars are scored against the last close that was not a bad print, so the reversal after
    a bad print is not flagged as well.
    """
    has_violation = " OR ".join(BAR_VIOLATION_CONDITIONS.values())
    valid_bars = (
        filter_valid_bars(prices)
        .where(f"({has_violation}) IS NOT TRUE")
        .withColumn("level", F.log("close_price"))
    )
    last_valid_log_close = F.last(
        F.expr("IF(misprinted, NULL, level)"), ignorenulls=True
    ).over(symbol_date_window().rowsBetween(Window.unboundedPreceding, -1))
    ratios_sql = ", ".join(f"{ratio}D, 1 / {ratio}D" for ratio in SPLIT_RATIOS)
    nearest_ratio_sql = f"array_min(transform(array({ratios_sql}), ratio -> struct(abs(move + ln(ratio)) AS miss, ratio AS ratio)))"
    is_overnight_gap = (
        "coalesce(abs(ln(try_divide(close_price, open_price))), 0) < abs(move) / 2"
    )
    is_persistent = "abs(level_after - level_before - move) < abs(move) / 2"
    volume_moves_inversely = "abs(volume_after - volume_before + move) < abs(move) / 2"
    return (
        _flag_bad_ticks(_with_neighbour_stats(_with_baseline_stats(valid_bars)))
        .withColumn("move", F.col("level") - last_valid_log_close)
        .selectExpr(
            "*",
            f"CASE WHEN {_is_price_jump('move')} THEN {nearest_ratio_sql} END AS nearest",
        )
        .selectExpr(
            "*",
            f"""CASE WHEN misprinted THEN 'bad_print'
                     WHEN nearest IS NULL THEN 'normal'
                     WHEN least(size(earlier), size(later)) < {PERSISTENCE_BARS} THEN 'unconfirmed'
                     WHEN nearest.miss < {SPLIT_TOLERANCE} AND {is_overnight_gap} AND {is_persistent} AND {volume_moves_inversely} THEN 'split'
                     ELSE 'jump'
                END AS verdict""",
        )
        .selectExpr(
            "symbol",
            "date",
            "close_price",
            "exp(move) - 1 AS daily_return",
            "abs(coalesce(move - usual, IF(misprinted, level - level_after, 0))) / deviation AS anomaly_score",
            "verdict != 'normal' AS is_anomaly",
            "verdict",
            "IF(verdict = 'split', nearest.ratio, NULL) AS split_ratio",
        )
    )


def adjust_for_splits(prices: DataFrame) -> DataFrame:
    """Back-adjust each bar's close and volume for the splits detected by `score_bars`."""
    reverse_date_window = Window.partitionBy("symbol").orderBy(F.desc("date"))
    splits = score_bars(prices).where("verdict = 'split'")
    factors = splits.select(
        "symbol",
        F.date_sub("date", 1).alias("date"),
        F.product("split_ratio").over(reverse_date_window).alias("factor"),
    )
    return join_as_of(
        prices.select("symbol", "date", "close_price", "volume"), factors, forward=True
    ).selectExpr(
        "symbol",
        "date",
        "close_price",
        "coalesce(factor, 1) AS split_factor",
        "close_price / coalesce(factor, 1) AS adjusted_close",
        "volume * coalesce(factor, 1) AS adjusted_volume",
    )


def _with_baseline_stats(bars: DataFrame) -> DataFrame:
    symbol_window = Window.partitionBy("symbol")
    mad = F.median(F.expr("abs(step - usual)")).over(symbol_window)
    return (
        bars.withColumn(
            "step", F.col("level") - F.lag("level").over(symbol_date_window())
        )
        .withColumn("usual", F.median("step").over(symbol_window))
        .withColumn("deviation", F.greatest(MAD_TO_STDDEV * mad, F.lit(MIN_STDDEV)))
    )


def _with_neighbour_stats(bars: DataFrame) -> DataFrame:
    """Add the log closes of the preceding and following bars, their medians, and the mean log volume on each side."""

    def array_median(column_name: str) -> Column:
        return F.expr(f"get(sort_array({column_name}), int(size({column_name}) / 2))")

    log_volume = F.log("volume")
    return bars.withColumns(
        {
            "earlier": F.array_compact(
                F.array(
                    *(
                        F.lag("level", n + 1).over(symbol_date_window())
                        for n in range(PERSISTENCE_BARS)
                    )
                )
            ),
            "later": F.array_compact(
                F.array(
                    *(
                        F.lead("level", n + 1).over(symbol_date_window())
                        for n in range(PERSISTENCE_BARS)
                    )
                )
            ),
            "volume_before": F.avg(log_volume).over(
                symbol_date_window().rowsBetween(-VOLUME_BARS, -1)
            ),
            "volume_after": F.avg(log_volume).over(
                symbol_date_window().rowsBetween(0, VOLUME_BARS - 1)
            ),
        }
    ).withColumns(
        {"level_before": array_median("earlier"), "level_after": array_median("later")}
    )


def _flag_bad_ticks(bars: DataFrame) -> DataFrame:
    """Flag bad prints as `misprinted`. A symbol's first bars lack a preceding level, so they use the following one."""
    diff_before = "(level - level_before)"
    diff_after = "(level - level_after)"
    is_transient = f"{_is_price_jump(diff_before)} AND abs(level_after - level_before) < abs({diff_before}) / 2"
    is_series_start = f"size(earlier) < 2 AND size(later) = {PERSISTENCE_BARS}"
    is_out_of_range = (
        f"greatest(level - ln(high), ln(low) - level) > {ANOMALY_MOVE_THRESHOLD}"
    )
    is_bad_print = f"""
        {_is_price_jump(diff_after)} AND ({is_transient} OR {is_series_start})
        OR {is_out_of_range} AND {_is_price_jump(f"coalesce({diff_before}, {diff_after})")}"""
    return bars.selectExpr("*", f"({is_bad_print}) IS TRUE AS misprinted")


def _is_price_jump(log_return_sql: str) -> str:
    return f"abs({log_return_sql} - usual) > greatest({ANOMALY_SCORE_THRESHOLD} * deviation, {ANOMALY_MOVE_THRESHOLD})"


def price_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an anomaly score and classification for every bar that passes the rule-based quality checks."""
    return score_bars(read_table(spark, data_dir, "stock_prices"))


def split_adjusted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust closes and volumes for splits the provider left unadjusted, so that they do not distort returns."""
    return adjust_for_splits(read_table(spark, data_dir, "stock_prices"))
