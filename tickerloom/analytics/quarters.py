"""Derive standalone quarterly figures from filings.

Companies report flow metrics as fiscal year-to-date totals, and the fourth quarter only as part of the annual total.
The fundamentals table stores one value per period end, so it mixes three-, six-, nine- and twelve-month periods. The
raw facts retain their start dates, which makes it possible to identify or derive individual quarters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.functions.json_values import strict_date
from tickerloom.operators.rows import first_row_per_key
from tickerloom.sources.filings import CONCEPT_TO_METRIC_SQL, extract_latest_valid_facts
from tickerloom.sources.landing import FILINGS, read_feed

# Metrics that are additive over time, and the valid lengths in days of fiscal quarters and years.
FLOW_METRICS = ("revenue", "net_income")
QUARTER_LENGTH_PREDICATE = "BETWEEN 80 AND 100"
YEAR_LENGTH_PREDICATE = "BETWEEN 350 AND 380"

SERIES_KEY = ["symbol", "metric", "unit"]
_PARTITION_BY_SERIES = f"PARTITION BY {', '.join(SERIES_KEY)}"


def derive_quarterly_values(facts: DataFrame) -> DataFrame:
    """Return one `value` per symbol, flow metric, unit and quarter, using the most recently filed figures.

    `is_derived` flags quarters that were not reported separately. `trailing_year` is the sum of a quarter and the
    previous three, or null if they are not consecutive.
    """
    increments = _subtract_known_quarters(_compute_period_increments(facts))
    quarters = first_row_per_key(
        increments.where(f"days {QUARTER_LENGTH_PREDICATE}"),
        [*SERIES_KEY, "end"],
        ["is_derived", F.desc("is_quarter")],
    )
    ttm_window = f"OVER ({_PARTITION_BY_SERIES} ORDER BY end ROWS 3 PRECEDING)"
    is_full_year = f"count(*) {ttm_window} = 4 AND datediff(end, min(end - days) {ttm_window}) {YEAR_LENGTH_PREDICATE}"
    return quarters.selectExpr(
        *SERIES_KEY,
        "end - days + 1 AS quarter_start",
        "end AS quarter_end",
        "value",
        "is_derived",
        f"IF({is_full_year}, sum(value) {ttm_window}, NULL) AS trailing_year",
    )


def _compute_period_increments(facts: DataFrame) -> DataFrame:
    """Convert cumulative figures to increments by subtracting the previous figure with the same start date.

    At most one quarter-length increment and one other increment are kept per series and end date.
    """
    periods = (
        facts.selectExpr(
            "*",
            f"{CONCEPT_TO_METRIC_SQL} AS metric",
            f"{strict_date('period_start')} AS start",
        )
        .withColumnRenamed("period_end_date", "end")
        .where(f"metric IN {FLOW_METRICS} AND start < end")
    )
    same_start_window = f"OVER ({_PARTITION_BY_SERIES}, start ORDER BY end)"
    increments = first_row_per_key(
        periods,
        [*SERIES_KEY, "start", "end"],
        [F.desc_nulls_last("filed_date"), F.desc("value")],
    ).selectExpr(
        *SERIES_KEY,
        "start",
        "end",
        f"datediff(end, coalesce(lag(end) {same_start_window}, start - 1)) AS days",
        f"value - lag(value, 1, 0) {same_start_window} AS value",
        f"lag(end) {same_start_window} IS NOT NULL AS is_derived",
    )
    increments = increments.selectExpr(
        "*", f"days {QUARTER_LENGTH_PREDICATE} AS is_quarter"
    )
    return first_row_per_key(
        increments, [*SERIES_KEY, "end", "is_quarter"], ["is_derived", F.desc("start")]
    )


def _subtract_known_quarters(increments: DataFrame) -> DataFrame:
    """Subtract from each longer increment, such as a full year, the known quarters it covers before its final one."""
    lookback_window = f"OVER ({_PARTITION_BY_SERIES} ORDER BY unix_date(end) RANGE BETWEEN 300 PRECEDING AND 1 PRECEDING)"
    known_quarters = f"collect_list(IF(is_quarter, struct(end, days, value), NULL)) {lookback_window}"
    return (
        increments.selectExpr("*", f"{known_quarters} AS known")
        .withColumn(
            "known",
            F.expr(
                "filter(known, quarter -> quarter.end - quarter.days >= end - days)"
            ),
        )
        .withColumns(
            {
                "days": F.expr(
                    "aggregate(known, days, (rest, quarter) -> rest - quarter.days)"
                ),
                "value": F.expr(
                    "aggregate(known, value, (rest, quarter) -> rest - quarter.value)"
                ),
                "is_derived": F.expr("is_derived OR size(known) > 0"),
            }
        )
    )


def quarterly_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarterly (including Q4) and trailing-twelve-month revenue and net income."""
    return derive_quarterly_values(
        extract_latest_valid_facts(read_feed(spark, data_dir, FILINGS))
    )
