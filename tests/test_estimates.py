"""Compare sketch-based approximations with exact results."""

from bisect import bisect_left, bisect_right

import pytest

from tests.support import collect_sorted_rows, run_sql
from tickerloom.analytics.crosscheck import WITH_SERIES_SQL
from tickerloom.analytics.news import approx_distinct_stories
from tickerloom.analytics.risk import QUANTILES, approx_return_quantiles


@pytest.mark.parametrize("tables", ["large_dir", "odd_dir"])
def test_approx_quantiles_are_observed_returns_within_rank_tolerance(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    exact_sql = f"""{WITH_SERIES_SQL}
        SELECT sector, date_trunc('month', date)::DATE AS month_start, list(daily_return ORDER BY daily_return)
        FROM moves GROUP BY GROUPING SETS ((sector, month_start), (sector))"""
    exact_rows = collect_sorted_rows(run_sql(data_dir, exact_sql))
    approx_rows = collect_sorted_rows(approx_return_quantiles(spark, data_dir))
    for (*group_key, returns), (sector, month, count, *estimates) in zip(
        exact_rows, approx_rows, strict=True
    ):
        assert [sector, month, count] == [*group_key, len(returns)]
        assert estimates == sorted(estimates)
        for quantile, estimate in zip(QUANTILES.values(), estimates):
            min_rank = bisect_left(returns, estimate) + 1
            max_rank = bisect_right(returns, estimate)
            tolerance = 0.001 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


@pytest.mark.parametrize("tables", ["large_dir", "odd_dir"])
def test_approx_distinct_story_and_source_counts_are_within_three_percent(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    exact_sql = f"""{WITH_SERIES_SQL}, news AS (FROM news_sentiment LEFT JOIN companies USING (symbol))
        SELECT days.*, count(*), count(DISTINCT url), count(DISTINCT source)
        FROM (SELECT DISTINCT sector, date FROM news) days
        JOIN news ON news.sector IS NOT DISTINCT FROM days.sector AND days.date - news.date BETWEEN 0 AND 29
        GROUP BY ALL"""
    expected = [
        (*row[:3], *(pytest.approx(count, rel=0.03) for count in row[3:]))
        for row in collect_sorted_rows(run_sql(data_dir, exact_sql))
    ]
    assert collect_sorted_rows(approx_distinct_stories(spark, data_dir)) == expected
