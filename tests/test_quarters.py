"""Tests for deriving quarterly values from cumulative filings."""

import random
from datetime import date, timedelta

from tests.support import assert_same_rows, make_df
from tickerloom.analytics.quarters import quarterly_figures, derive_quarterly_values

FACTS_SCHEMA = (
    "symbol string, concept string, unit string, period_start string, period_end_date date, value double, "
    "filed_date date"
)


def fiscal_quarter_start(quarter: int) -> date:
    """Return the quarter's start date in a fiscal calendar of 13-week quarters."""
    return date(2018, 1, 7) + timedelta(weeks=13 * quarter)


def last_day(quarter: int) -> date:
    return fiscal_quarter_start(quarter + 1) - timedelta(days=1)


def test_derives_quarterly_values_from_year_to_date_reports(spark):
    rng = random.Random(2)
    true_values = [float(rng.randrange(-50, 500)) for _ in range(13)]

    def fact(
        first: int, last: int, error: float = 0, filing_lag_days: int = 40
    ) -> tuple:
        value = sum(true_values[first : last + 1]) + error
        filed_date = last_day(last) + timedelta(days=filing_lag_days)
        return (
            "A",
            "Revenues",
            "USD",
            str(fiscal_quarter_start(first)),
            last_day(last),
            value,
            filed_date,
        )

    # Year 1 is reported cumulatively, year 2 only reports quarters 5 and 6 combined, and year 3 is reported by quarter.
    facts = [
        fact(0, 0),
        fact(0, 1),
        fact(0, 2),
        fact(0, 3),
        fact(4, 4),
        fact(4, 6),
        fact(4, 7),
    ]
    facts += [fact(8, 8), fact(9, 9), fact(10, 10), fact(8, 11), fact(12, 12)]
    facts += [fact(0, 1, error=99, filing_lag_days=30), fact(0, 2)]
    facts += [
        ("A", "Revenues", "USD", start, last_day(5), 1.0, None)
        for start in (None, "soon", "2030-01-01")
    ]
    facts += [
        ("A", "Assets", "USD", str(fiscal_quarter_start(0)), last_day(0), 1.0, None)
    ]

    expected = []
    for quarter in set(range(13)) - {5, 6}:
        window = range(quarter - 3, quarter + 1)
        trailing_year = (
            sum(true_values[q] for q in window)
            if quarter >= 3 and not {5, 6} & set(window)
            else None
        )
        is_derived = quarter not in (0, 4, 8, 9, 10, 12)
        date_range = (fiscal_quarter_start(quarter), last_day(quarter))
        expected.append(
            (
                "A",
                "revenue",
                "USD",
                *date_range,
                true_values[quarter],
                is_derived,
                trailing_year,
            )
        )
    assert_same_rows(
        derive_quarterly_values(make_df(spark, facts, FACTS_SCHEMA)), expected
    )


def test_quarterly_figures_are_unique_and_include_derived_values(spark, small_dir):
    quarters = quarterly_figures(spark, small_dir).toPandas()
    assert not quarters.duplicated(["symbol", "metric", "unit", "quarter_end"]).any()
    assert quarters.is_derived.any() and quarters.trailing_year.notna().any()
