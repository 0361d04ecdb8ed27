"""Tests for the sentiment backtest and the minimum-variance portfolio."""

import numpy as np
import pytest

from tests.support import assert_same_rows, bar, day, make_df, history, write_tables
from tickerloom.analytics.backtest import sentiment_strategy_backtest
from tickerloom.analytics.portfolio import (
    compute_min_variance_weights,
    minimum_variance_portfolio,
)
from tickerloom.operators.returns import compute_returns
from tickerloom.sources.tables import read_table


def assert_minimum_variance(portfolio, returns):
    """Assert near-minimum variance using the convexity lower bound: 2 * min(marginal risk) - portfolio variance."""
    portfolio = portfolio.toPandas().set_index("symbol").sort_index()
    panel = (
        returns.select("symbol", "date", "daily_return")
        .toPandas()
        .pivot(index="symbol", columns="date")
    )
    panel = panel[(panel.count(axis=1) >= 60) & (panel.std(axis=1) > 1e-9)]
    centred = panel.sub(panel.mean(axis=1), axis=0).fillna(0).to_numpy()
    scaled = (
        centred
        * (panel.std(axis=1).to_numpy() / np.linalg.norm(centred, axis=1))[:, None]
    )
    covariance = (scaled @ scaled.T + np.diag(panel.var(axis=1))) / 2
    weights = portfolio["weight"].to_numpy()
    variance = weights @ covariance @ weights
    assert portfolio["volatility"].to_dict() == pytest.approx(
        panel.std(axis=1).to_dict()
    )
    assert weights.min() >= 0 and weights.sum() == pytest.approx(1)
    assert portfolio["portfolio_volatility"].to_numpy() == pytest.approx(
        np.sqrt(variance)
    )
    held_mask = weights > 0
    optimal_weights = np.linalg.solve(
        covariance[held_mask][:, held_mask], np.ones(held_mask.sum())
    )
    optimal_weights /= optimal_weights.sum()
    marginal_risk = covariance[:, held_mask] @ optimal_weights
    assert (
        2 * marginal_risk.min() - marginal_risk[held_mask] @ optimal_weights
        >= variance / 1.001**2
    )


def test_backtest_matches_hand_calculated_results(spark, tmp_path):
    prices = history("A", [10, 10, 11, 11]) + [
        bar("B", 0, 20),
        bar("B", 1, 20),
        bar("B", 2, None),
        bar("B", 8, 10),
    ]
    news = [("A", day(0), "up", 0.8, None, "a"), ("B", day(0), "down", -0.2, None, "b")]
    news += [("A", day(1), "the same story again", -1, None, "a")]
    result = sentiment_strategy_backtest(
        spark, write_tables(tmp_path, stock_prices=prices, news_sentiment=news)
    )
    assert_same_rows(
        result,
        [
            (day(0), 0, 0.0, 0.0, 0.0, 0.0),
            (day(1), 2, 0.5 * 0.1 + 0.5 * 0.5, 1.0, 0.299, 0.299),
            (day(2), 1, 0.0, 1.0, -0.001, 0.298),
            (day(3), 1, 0.0, 0.0, 0.0, 0.298),
            (day(8), 0, 0.0, 0.0, 0.0, 0.298),
        ],
    )


@pytest.mark.parametrize("tables", ["large_dir", "odd_dir"])
def test_portfolio_minimizes_variance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    returns = compute_returns(read_table(spark, data_dir, "stock_prices"))
    assert_minimum_variance(minimum_variance_portfolio(spark, data_dir), returns)


def test_portfolio_minimizes_variance_with_fewer_basis_vectors_than_dates(spark):
    rng = np.random.default_rng(1)
    daily_returns = (rng.normal(size=70) + rng.normal(size=(12, 70))) * rng.uniform(
        0.01, 0.04, (12, 1)
    )
    rows = [
        (f"S{i:02}", day(n), value)
        for i, series in enumerate(daily_returns)
        for n, value in enumerate(series)
    ]
    returns = make_df(spark, rows, "symbol string, date date, daily_return double")
    assert_minimum_variance(
        compute_min_variance_weights(returns, basis_cells=70 * 6), returns
    )
