"""Test marts and analyses against small, hand-calculated examples covering ties, nulls and date boundaries."""

import json
from datetime import date

import pytest

from tests.support import (
    assert_same_rows,
    bar,
    day,
    history,
    make_timestamp,
    make_price_body,
    write_tables,
)
from tickerloom.cli import find_queries

QUERIES = find_queries()


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: QUERIES[name](spark, write_tables(tmp_path, **tables))


def make_fundamentals_row(
    symbol, period_end, metric, value, form="10-K", unit="USD", filed=None
):
    return (
        symbol,
        day(period_end),
        form,
        metric,
        value,
        unit,
        None if filed is None else day(filed),
    )


def story(symbol, day_offset, score, url):
    return (symbol, day(day_offset), "headline", score, None, url)


def make_file_rows(path, bodies, subject="A"):
    return [
        (file_id, subject, path, make_timestamp(file_id), body)
        for file_id, body in enumerate(bodies)
    ]


def observations(*pairs):
    return json.dumps(
        {
            "observations": [
                {"date": obs_date, "value": value} for obs_date, value in pairs
            ]
        }
    )


def test_sector_volume_summary_normalises_case_and_groups_unknown_sectors(run):
    result = run(
        "sector_volume_summary",
        stock_prices=[
            *history("A", [10, 11]),
            *history("B", [3, 4]),
            bar("C", 0, 0, None),
            bar("C", 1, 5, -7),
        ],
        dim_metadata=[("A", "", "ENERGY"), ("B", "", "energy")],
    )
    energy_rows = [
        ("Energy", day(0), 200, None),
        ("Energy", day(1), 200, (0.1 + 0.333333) / 2),
    ]
    assert_same_rows(
        result, [*energy_rows, (None, day(0), None, None), (None, day(1), -7, None)]
    )


def test_revenue_growth_uses_previous_report_of_same_form(run):
    fundamentals = [
        make_fundamentals_row("A", end, "revenue", value)
        for end, value in ((0, 0.0), (400, 3.0), (1500, 4.0))
    ]
    fundamentals += [
        make_fundamentals_row("A", 800, "revenue", 9.0, form=None),
        make_fundamentals_row("A", 0, "total_assets", 0.0),
    ]
    fundamentals += [
        make_fundamentals_row("A", end, "long_term_debt", 2.0) for end in (0, 1500)
    ] + [make_fundamentals_row("A", 1500, "total_assets", 3.0)]
    result = run(
        "fundamental_metrics",
        fundamentals=fundamentals,
        dim_metadata=[("A", "", "ENERGY")],
    )
    assert_same_rows(
        result.where("sector = 'ENERGY'").select(
            "period_end_date", "revenue_yoy_growth", "debt_to_assets"
        ),
        [
            (day(0), None, None),
            (day(400), None, None),
            (day(800), None, None),
            (day(1500), 0.3333, 0.6667),
        ],
    )


@pytest.mark.parametrize(
    "name, values",
    [
        ("macro_stock_overlay", [(None, None), (2.0, None), (None, None)]),
    ],
)
def test_macro_values_align_with_price_dates(run, name, values):
    macros = [
        ("FEDFUNDS", day(1), 1.0),
        ("FEDFUNDS", day(1), 2.0),
        ("CPIAUCSL", day(5), 7.0),
        ("fedfunds", day(0), 9),
    ]
    result = run(
        name, stock_prices=[bar("A", n, None) for n in (0, 1, 7)], macros=macros
    )
    expected = [(day(n), *pair) for n, pair in zip((0, 1, 7), values)]
    assert_same_rows(result.select("date", "fed_funds_rate", "cpi"), expected)


def test_sentiment_returns_span_gaps_and_are_null_on_non_trading_days(run):
    result = run(
        "sentiment_vs_returns",
        stock_prices=[bar("A", 3, 10), bar("A", 4, 11), bar("A", 30, 22)],
        dim_metadata=[("A", "", "ENERGY")],
        news_sentiment=[story("A", 4, 0.5, "x")] * 2
        + [story("A", 4, -0.4, "y"), story("A", 5, 1, "z")],
    )
    assert_same_rows(
        result,
        [
            ("A", day(4), 0.2, 3, "Energy", 0.1, 11.0, 1.0),
            ("A", day(5), 1.0, 1, *[None] * 4),
        ],
    )


def test_max_drawdown_breaks_peak_and_trough_ties_by_earliest_date(run):
    prices = (
        history("A", [10, 10, 5, 0, 5, 10, 12])
        + history("UP", [1, 1, 2])
        + history("DOWN", [4, None, 3])
    )
    assert_same_rows(
        run("max_drawdown", stock_prices=prices + history("BAD", [-1])),
        [
            ("A", -0.5, day(0), day(2), day(5)),
            ("UP", 0.0, None, None, None),
            ("DOWN", -0.25, day(0), day(2), None),
        ],
    )


def test_sma_crossovers_treat_equal_averages_as_not_above(run):
    result = run(
        "sma_crossovers", stock_prices=history("A", [10] * 20 + [15, None, 5, 10])
    )
    expected = [
        ("A", day(20), "up", 15.0, 11.0, 10.25, -2 / 3),
        ("A", day(22), "down", 5.0, 10.0, 10.0, None),
    ]
    assert_same_rows(result, expected)


def test_momentum_breaks_ties_by_symbol_and_excludes_symbols_missing_a_month(run):
    def make_monthly_bars(symbol, january_close, july_close, august_close):
        return [
            bar(symbol, 0, 99),
            bar(symbol, 1, january_close),
            bar(symbol, 190, july_close),
            bar(symbol, 220, august_close),
        ]

    prices = (
        make_monthly_bars("A", 1, 2, 3)
        + make_monthly_bars("B", 2, 4, 2)
        + make_monthly_bars("C", 4, 2, 2)
        + make_monthly_bars("D", 1, None, 2)
    )
    august = date(2021, 8, 1)
    assert_same_rows(
        run("momentum_quintiles", stock_prices=prices),
        [
            (august, 1, 1, -0.5, 0.0),
            (august, 2, 1, 1.0, 0.5),
            (august, 4, 1, 1.0, -0.5),
        ],
    )


def test_trading_gaps_span_non_trading_days(run):
    prices = [bar("ALL", n, 1) for n in (0, 1, 4, 7, 8, 9)] + [
        bar("A", 1, 1),
        bar("A", 8, None),
    ]
    expected = [("A", day(4), day(7), 2, False), ("A", day(9), day(9), 1, True)]
    assert_same_rows(run("trading_gaps", stock_prices=prices), expected)


def test_price_panel_forward_fills_trading_days_only(run):
    prices = [
        bar("A", 0, 0),
        bar("A", 1, 5),
        bar("B", 4, None),
        bar("A", 7, -1),
        bar("A", 8, 6),
        bar("A", 9, None),
    ]
    rows = [(1, 5.0, 1, 0), (4, 5.0, 1, 1), (7, 5.0, 1, 2), (8, 6.0, 8, 0)]
    expected = [
        ("A", day(offset), close, day(source_offset), days_carried)
        for offset, close, source_offset, days_carried in rows
    ]
    assert_same_rows(run("filled_price_panel", stock_prices=prices), expected)


def test_valuation_uses_latest_period_earnings_from_day_after_filing(run):
    reports = [(-400, 2.0, 0), (-800, 9.0, 1), (-30, -5.0, 2)]
    fundamentals = [
        make_fundamentals_row(
            "A", end, "eps_diluted", value, unit="USD/shares", filed=filed
        )
        for end, value, filed in reports
    ]
    fundamentals += [
        make_fundamentals_row("A", -10, "eps_diluted", 1.0, unit="EUR/shares", filed=0)
    ]
    result = run(
        "point_in_time_valuation",
        stock_prices=history("A", [10, 10, 10, 10, 0]),
        fundamentals=fundamentals,
    )
    assert_same_rows(
        result.select("date", "pe_ratio", "earnings_yield"),
        [
            (day(0), None, None),
            (day(1), 5.0, 0.2),
            (day(2), 5.0, 0.2),
            (day(3), None, -0.5),
        ],
    )


def test_filing_event_matches_return_up_to_four_days_later(run):
    days = [*range(6), *range(11, 17)]
    closes = [10, 11, 11, 11, 11, 11, 22, 22, 22, 22, 22, 11]
    prices = [bar("A", n, close) for n, close in zip(days, closes)] + [
        bar("FLAT", n, 1) for n in days
    ]
    fundamentals = [
        make_fundamentals_row("A", -filed, "revenue", 1.0, filed=filed)
        for filed in (5, 6, 7, 11, 12)
    ]
    result = run("filing_event_returns", stock_prices=prices, fundamentals=fundamentals)
    assert_same_rows(
        result, [("A", day(filed), day(11), 0.05, 0.5, -0.25) for filed in (7, 11)]
    )


def test_screener_counts_deduplicated_articles_in_30_day_window(run):
    fundamentals = [
        make_fundamentals_row("A", -9, *pair)
        for pair in (("revenue", 8.0), ("net_income", 2.0), ("total_assets", 0.0))
    ]
    news = [
        story("A", -9, 1, "old"),
        story("A", 0, 1, "old"),
        story("A", -8, 0.2, "x"),
        story("A", -8, 0.6, "x"),
    ]
    result = run(
        "stock_screener",
        dim_metadata=[("A", "", "REAL ESTATE"), ("IDLE", "", None)],
        stock_prices=history("A", [4] + [5] * 21 + [None]),
        fundamentals=[
            *fundamentals,
            make_fundamentals_row("A", 0, "revenue", 1.0, form="10-Q"),
        ],
        news_sentiment=[*news, story("A", 21, 0.4, "y"), story("A", 22, 1, "z")],
    )
    expected = ("A", "Real Estate", day(21), 5.0, 0.25, day(-9), 0.25, None, 2, 0.3)
    assert_same_rows(result, [expected, ("IDLE", *[None] * 7, 0, None)])


def test_week_spanning_year_boundary_produces_one_bar(run):
    prices = [
        ("A", day(-4), None, 9.0, 2.0, 5.0, None),
        ("A", day(-1), 4.0, 7.0, None, 6.0, 3),
        bar("A", -2, 0, 50),
    ]
    assert_same_rows(
        run("period_bars", stock_prices=prices)
        .where("grain IN ('week', 'year')")
        .drop("symbol"),
        [
            ("week", day(-7), 4.0, 9.0, 2.0, 6.0, 3, 2),
            ("year", date(2020, 1, 1), None, 9.0, 2.0, 5.0, None, 1),
            ("year", date(2021, 1, 1), 4.0, 7.0, None, 6.0, 3, 1),
        ],
    )


def test_top_movers_break_ties_by_symbol_and_exclude_unchanged_closes(run):
    prices = [row for symbol in "KJIHGFEDCBA" for row in history(symbol, [1, 2])]
    result = run(
        "top_movers",
        stock_prices=prices + history("SAME", [1, 1]) + history("LOW", [2, 1]),
    )
    gainers = [
        ("gainer", rank, symbol) for rank, symbol in enumerate("ABCDEFGHIJ", start=1)
    ]
    assert_same_rows(
        result.select("side", "place", "symbol"), [*gainers, ("loser", 1, "LOW")]
    )


def test_new_highs_use_364_day_lookback(run):
    result = run(
        "market_breadth",
        stock_prices=history("A", [9, 1]) + history("A", [2, 3, 3], start=364),
    )
    counts = {0: (0, 0, 0, 0, 0, 0), 1: (0, 1, 0, 0, 1, -1), 364: (1, 0, 0, 0, 0, 0)}
    counts |= {365: (1, 0, 0, 1, 0, 1), 366: (0, 0, 1, 0, 0, 1)}
    assert_same_rows(result, [(day(n), *row) for n, row in counts.items()])


def test_sector_index_compounds_mean_returns(run):
    result = run(
        "sector_index",
        stock_prices=history("A", [10, 12, 6]) + history("B", [5, 5, None]),
    )
    assert_same_rows(
        result, [(None, day(1), 2, 0.1, 110.0), (None, day(2), 1, -0.5, 55.0)]
    )


def test_rollup_distinguishes_null_sector_from_grand_total(run):
    result = run(
        "sector_calendar_rollup",
        stock_prices=[bar("A", 86, 2, 10), bar("A", 87, 3, -5)],
    )
    quarters = [
        ("quarter", None, 2021, 1, 1, 1, 10, 20.0, None),
        ("quarter", None, 2021, 2, 1, 1, 0, 0.0, 0.5),
    ]
    parent_levels = [
        ("year", None, 2021),
        ("sector", None, None),
        ("total", None, None),
    ]
    assert_same_rows(
        result,
        [*quarters, *((*level, None, 2, 1, 10, 20.0, 0.5) for level in parent_levels)],
    )


def test_volume_spike_uses_inclusive_3x_threshold_and_three_day_news_lookback(run):
    prices = [bar(symbol, n, 1, 10) for symbol in "AB" for n in range(20)] + [
        bar("A", 20, 1, 30),
        bar("B", 20, 1, 29),
    ]
    news = [
        story("A", offset, score, str(offset))
        for offset, score in ((16, 1), (17, 0.1), (20, 0.3), (21, 1))
    ]
    result = run("volume_spike_news", stock_prices=prices, news_sentiment=news)
    assert_same_rows(result, [("A", day(20), 30, 10.0, 2, 0.2)])


def test_revenue_growth_ranks_ties_equally_and_requires_350_to_380_day_interval(run):
    cases = [
        ("A", 350, 2.0),
        ("B", 380, 2.0),
        ("C", 365, 1.5),
        ("D", 365, 1.0),
        ("NEAR", 349, 9),
        ("FAR", 381, 9),
    ]
    fundamentals = [
        make_fundamentals_row(symbol, 0, "revenue", value) for symbol, _, value in cases
    ]
    fundamentals += [
        make_fundamentals_row(symbol, -lag_days, "revenue", 1.0)
        for symbol, lag_days, _ in cases
    ]
    result = run("revenue_growth_ranks", fundamentals=fundamentals)
    expected = [(symbol, rank, 4, 0.75) for symbol, rank in zip("ABCD", (1, 1, 3, 4))]
    assert_same_rows(
        result.select("symbol", "growth_rank", "peer_count", "peer_median"), expected
    )


def test_beta_is_two_when_returns_are_twice_market_returns(run):
    result = run(
        "rolling_beta",
        stock_prices=history("A", [10, 20] * 30 + [10]) + history("FLAT", [1] * 61),
    )
    assert_same_rows(
        result, [("A", day(60), 2.0, 0.0, 1.0), ("FLAT", day(60), 0.0, 0.0, None)]
    )


def test_correlation_of_alternating_sentiment_and_returns_flips_sign_at_lag_one(run):
    news = [story("A", n, 0.5 if n % 2 else -0.5, str(n)) for n in range(11)]
    result = run(
        "sentiment_return_correlation",
        stock_prices=history("A", [10, 20] * 5 + [10]),
        news_sentiment=news,
    )
    assert_same_rows(result, [("A", 0, 10, 1.0), ("A", 1, 10, -1.0)])


def test_co_mentions_require_three_distinct_shared_articles(run):
    urls_by_symbol = {"A": "xyzw", "B": "xyz", "C": "xxy"}
    news = [
        story(symbol, 0, 0, url)
        for symbol, urls in urls_by_symbol.items()
        for url in urls
    ]
    assert_same_rows(
        run("co_mentioned_symbols", news_sentiment=news), [("A", "B", 3, 0.75)]
    )


def test_reverted_macro_value_creates_new_vintage(run):
    files = make_file_rows(
        "any",
        [observations(("2021-01-04", value)) for value in ("1", "1.0", ".", "2", "1")],
    )
    expected = [
        (1, 1.0, make_timestamp(0), make_timestamp(3)),
        (2, 2.0, make_timestamp(3), make_timestamp(4)),
        (3, 1.0, make_timestamp(4), None),
    ]
    assert_same_rows(
        run("macro_vintages", macro_files=files).drop("series_id", "date"), expected
    )


def test_company_history_change_detection_is_case_sensitive(run):
    bodies = [
        json.dumps({"Symbol": "B", "Sector": sector})
        for sector in (None, "", "OIL", "Oil")
    ]
    result = run(
        "company_history", quote_files=make_file_rows("A/A_metadata.json", bodies)
    ).drop("company_name", "valid_to")
    assert_same_rows(
        result,
        [
            ("B", 1, "", make_timestamp(0)),
            ("B", 2, "OIL", make_timestamp(2)),
            ("B", 3, "Oil", make_timestamp(3)),
        ],
    )


def test_price_revision_references_last_file_with_old_value(run):
    bodies = [
        make_price_body(closes)
        for closes in ({0: 1}, {0: 1}, {0: 1}, {1: 5}, {0: 2}, {0: 2}, {0: 2}, {0: 1})
    ]
    result = run(
        "price_revisions", quote_files=make_file_rows("A/A_2021-04-01.json", bodies)
    )
    assert_same_rows(
        result.select("file_id", "previous_file_id", "old_close"),
        [(4, 2, 1.0), (7, 6, 2.0)],
    )


def test_reconciliation_covers_only_overlapping_date_range(run):
    files = make_file_rows(
        "A/A_2021-04-01.json",
        [make_price_body({1: 1.0, 2: 1.0001, 3: 1.0, 5: 1.0, 9: 1.0}), "{}"],
    )
    result = run(
        "price_reconciliation",
        quote_files=files,
        stock_prices=[bar("A", n, 1.0) for n in (0, 1, 2, 4, 5)],
    )
    expected = [
        (day(2), "differs"),
        (day(3), "missing_in_warehouse"),
        (day(4), "missing_in_file"),
    ]
    assert_same_rows(result.select("date", "status"), expected)


def test_year_to_date_value_does_not_restate_quarterly_value(run):
    quarterly_filings = [
        ("2020-04-01", "2020-08-01", 5),
        ("2020-04-01", "2021-08-01", 6),
        ("2020-04-01", "2021-08-01", 7),
    ]
    facts = [
        {
            "start": start,
            "end": "2020-06-30",
            "form": "10-Q",
            "filed": filed_date,
            "val": value,
        }
        for start, filed_date, value in [
            *quarterly_filings,
            ("2020-01-01", "2021-09-01", 11),
        ]
    ]
    body = json.dumps({"facts": {"us-gaap": {"Revenues": {"units": {"USD": facts}}}}})
    result = run("filing_restatements", filing_files=make_file_rows("any", [body]))
    expected = [("2020-04-01", 5.0, 7.0, 2)]
    assert_same_rows(
        result.select("period_start", "first_value", "last_value", "filing_days"),
        expected,
    )


def test_latest_snapshot_orders_by_path_then_fetch_time(run):
    paths = [
        "A_2021-04-02.json",
        "A_2021-04-02.json",
        "A_2021-04-01.json",
        "A_metadata.json",
    ]
    files = [
        (n, "A", path, make_timestamp(n), None) for n, path in enumerate(paths)
    ] + [(9, "B", "B.json.tmp", make_timestamp(0), "")]
    expected = [("prices", "A", paths[1], 1, 2), ("prices", "B", None, None, 0)]
    assert_same_rows(run("latest_snapshots", quote_files=files), expected)
