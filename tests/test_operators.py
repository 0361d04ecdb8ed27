"""Test skew-handling operators against brute-force references, using small blocks and many tasks to force splits."""

import random
from collections import Counter, defaultdict
from itertools import combinations, groupby, pairwise

import numpy as np
import pytest

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    day,
    make_df,
    make_timestamp,
    collect_sorted_rows,
    run_sql,
)
from tickerloom.analytics.crosscheck import (
    CO_MENTIONED_SYMBOLS_SQL,
    PEER_CORRELATIONS_SQL,
    WITH_SERIES_SQL,
)
from tickerloom.analytics.network import co_mention_groups, co_mention_rank
from tickerloom.analytics.risk import market_factor_loadings
from tickerloom.analytics.trend import exponential_averages
from tickerloom.operators.components import connected_components
from tickerloom.operators.factor import compute_leading_factor
from tickerloom.operators.history import (
    changes,
    select_change_candidates,
    build_scd2_versions,
)
from tickerloom.operators.joins import join_as_of
from tickerloom.operators.overlap import find_connected_symbols, count_shared_stories
from tickerloom.operators.pagerank import page_rank
from tickerloom.operators.peers import find_top_correlated_peers
from tickerloom.operators.ranking import with_position
from tickerloom.operators.returns import compute_returns, normalise_sectors
from tickerloom.operators.rolling import rolling_co_moments, with_trailing_extremes
from tickerloom.sources.tables import read_tables


@pytest.fixture
def chance():
    return random.Random(3)


def reference_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while any(labels[a] != labels[b] for a, b, *_ in edges):
        for a, b, *_ in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def reference_page_rank(nodes, edges):
    weights = np.zeros((len(nodes), len(nodes)))
    for a, b, weight, *_ in edges:
        weights[nodes.index(a), nodes.index(b)] = weights[
            nodes.index(b), nodes.index(a)
        ] = weight
    out_weights = np.where(weights.any(axis=0), weights, 1)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * out_weights / out_weights.sum(axis=0),
        np.full(len(nodes), 0.15),
    )
    return zip(nodes, np.count_nonzero(weights, axis=0), scores / len(nodes))


def reference_factor_loadings(matrix):
    _, sigma, vt = np.linalg.svd(matrix.fillna(0), full_matrices=False)
    loadings = vt[0] * np.sign(vt[0].sum())
    explained_variance_ratio = sigma[0] ** 2 / (sigma**2).sum()
    return [
        (symbol, loading, explained_variance_ratio)
        for symbol, loading in zip(matrix.columns, loadings)
    ]


def test_with_position_handles_skewed_keys_null_keys_and_ties(
    spark, chance, many_tasks
):
    rows = [
        (chance.choice(["hot"] * 6 + ["cold", None]), chance.choice([0, 0, 0, 1, 2]), n)
        for n in range(400)
    ]
    actual = with_position(
        make_df(spark, rows, "team string, score int, id int"),
        ["team"],
        ["score", "id"],
        "id",
    )
    teams = {
        team: [row for row in rows if row[0] == team] for team in ("hot", "cold", None)
    }
    expected = [
        (
            *row,
            sum(other[2] for other in team if other[1:] < row[1:]),
            sum(other[2] for other in team),
        )
        for team in teams.values()
        for row in team
    ]
    assert_same_rows(actual, expected)


def test_changes_and_scd2_versions_handle_close_and_tied_timestamps(
    spark, chance, many_tasks
):
    timestamps = [
        make_timestamp(minutes)
        for minutes in (0, 0, 0, 0.2, 0.9, 1, 1.5, 2, 7, 7.1, 5000)
    ]
    states = ["x", "x", "y", None]
    rows = [
        (chance.choice("aaaaaabc"), chance.choice(timestamps), n, chance.choice(states))
        for n in range(300)
    ]
    snapshots = make_df(
        spark,
        rows,
        "name string, fetched_at timestamp_ntz, file_id bigint, state string",
    )
    expected_changes, expected_versions = [], []
    for name, group in groupby(sorted(rows), key=lambda row: row[0]):
        change_points = [
            (row, prev)
            for prev, row in pairwise([None, *group])
            if not prev or prev[3] != row[3]
        ]
        expected_changes += [(row[2], prev and prev[2]) for row, prev in change_points]
        valid_to = [row[1] for row, _ in change_points[1:]] + [None]
        expected_versions += [
            (name, n + 1, row[3], row[1], valid_to[n])
            for n, (row, _) in enumerate(change_points)
        ]
    for files_per_chunk in (1, 40, 1000):
        actual = changes(snapshots, ["name"], ["state"], files_per_chunk)
        assert_same_rows(
            actual.selectExpr("file_id", "previous.file_id AS before"), expected_changes
        )
    assert_same_rows(
        build_scd2_versions(snapshots, ["name"], ["state"]), expected_versions
    )


@pytest.mark.parametrize(
    "forward, values",
    [(False, [None, 1, 1, None, None]), (True, [1, 1, None, None, None])],
)
def test_as_of_join_includes_exact_matches_and_preserves_nulls(spark, forward, values):
    left = make_df(spark, [("A", day(n)) for n in range(5)], "symbol string, date date")
    right = make_df(
        spark,
        [("A", day(1), 1), ("A", day(3), None), ("B", day(2), 9)],
        "symbol string, date date, v int",
    )
    assert_same_rows(
        join_as_of(left, right, forward=forward),
        [("A", day(n), v) for n, v in enumerate(values)],
    )


def test_trailing_extremes_handle_gaps_and_pre_epoch_dates(spark, chance):
    rows = [
        (s, day(n - 18660), chance.randrange(9))
        for s in "AB"
        for n in range(80)
        if chance.random() < 0.4
    ]
    expected = []
    for symbol, date, value in rows:
        window = [v for s, d, v in rows if s == symbol and 1 <= (date - d).days <= 5]
        expected.append(
            (symbol, date, value, max(window, default=None), min(window, default=None))
        )
    assert_same_rows(
        with_trailing_extremes(
            make_df(spark, rows, "symbol string, date date, v int"), "v", 5
        ),
        expected,
    )


@pytest.mark.parametrize("count", [7, 12])
def test_rolling_moments_are_numerically_stable_for_large_values(spark, chance, count):
    rows = [
        ("A", day(n), 1e5 + chance.random(), 3.3 if n > 15 else chance.random())
        for n in range(40)
    ]
    expected = []
    for end in range(count, len(rows) + 1):
        x, y = np.array([row[2:] for row in rows[end - count : end]]).T
        expected.append(
            (
                "A",
                day(end - 1),
                x.mean(),
                y.mean(),
                x.var(ddof=1),
                y.var(ddof=1),
                np.cov(x, y)[0, 1],
            )
        )
    series = make_df(spark, rows, "symbol string, date date, x double, y double")
    assert_same_rows(rolling_co_moments(series, "x", "y", count), expected)


@pytest.mark.parametrize("wide_story", [3, 12, 100])
def test_shared_story_counts_are_exact_for_any_fanout_threshold(
    spark, chance, many_tasks, wide_story
):
    symbols = [f"S{n}" for n in range(30)]
    story_sizes = [30, 25, 25, 14, *(chance.randrange(1, 7) for _ in range(60))]
    stories = {
        f"url{n}": sorted(chance.sample(symbols, size))
        for n, size in enumerate(story_sizes)
    }
    stories |= {
        f"copy{n}": stories[f"url{original}"]
        for n, original in enumerate([1, 3, 3, 5, 6, 6, 7])
    }
    pair_counts = Counter(
        pair for mentioned in stories.values() for pair in combinations(mentioned, 2)
    )
    mentions = make_df(
        spark,
        [(s, url) for url, mentioned in stories.items() for s in mentioned],
        "symbol string, url string",
    )
    assert_same_rows(
        count_shared_stories(mentions, 3, wide_story),
        [(*pair, n) for pair, n in pair_counts.items() if n >= 3],
    )


@pytest.mark.parametrize("wide_story", [3, 100])
def test_connected_symbols_match_components_of_full_edge_list(
    spark, chance, many_tasks, wide_story
):
    symbols = [f"S{n}" for n in range(80)]
    symbol_sets = [
        sorted(chance.sample(symbols, size))
        for size in [40, 25, *(chance.randrange(2, 7) for _ in range(30))]
    ]
    stories = [*symbol_sets, *symbol_sets[2:14], *symbol_sets[2:7]]
    pair_counts = Counter(
        pair for mentioned in stories for pair in combinations(mentioned, 2)
    )
    roots = reference_connected_components(
        symbols, [(*pair, n) for pair, n in pair_counts.items() if n >= 3]
    )
    rows = [
        (symbol, str(url))
        for url, mentioned in enumerate(stories)
        for symbol in mentioned
    ]
    actual = find_connected_symbols(
        make_df(spark, rows, "symbol string, url string"), 3, wide_story
    )
    assert_same_rows(
        actual, [(node, root) for node, root in roots.items() if node != root]
    )


def test_connected_symbols_avoid_pair_explosion_for_high_fanout_stories(spark):
    """Materialising every edge would produce over a billion rows."""
    url_expr = "explode(array('x', 'y', 'z', string(id % 2), string(2 + id % 3), string(5 + id % 5))) AS url"
    mentions = spark.range(50_000).selectExpr("string(id) AS symbol", url_expr)
    assert_same_rows(
        find_connected_symbols(mentions, 3).groupBy("root").count(), [("0", 49_999)]
    )


def test_change_candidates_keep_only_first_and_last_of_consecutive_duplicates(
    spark, many_tasks
):
    files = make_df(
        spark,
        [
            (n, "A", "path", make_timestamp(n), body)
            for n, body in enumerate("aaaabbaaaa")
        ],
        "quote_files",
    )
    candidates = select_change_candidates(files, "symbol", files_per_piece=9).select(
        "file_id", "piece"
    )
    assert_same_rows(
        candidates, [(0, 0), (3, 0), (4, 0), (5, 0), (6, 0), (8, 0), (9, 1)]
    )


def test_shared_story_counts_avoid_pair_explosion_for_two_high_fanout_stories(spark):
    """Materialising every symbol pair would produce five billion rows."""
    url_expr = "explode(array('x', 'y', string(id div 2))) AS url"
    mentions = spark.range(100_000).selectExpr("string(id) AS symbol", url_expr)
    assert count_shared_stories(mentions, 3).count() == 50_000


def test_identical_symbol_sets_are_deduplicated_before_pairing(spark):
    """Generating pairs separately for each story would produce a billion rows."""
    mentions = spark.range(2_000_000).selectExpr(
        "string(id % 1000) AS symbol", "string(id div 1000) AS url"
    )
    assert_same_rows(
        count_shared_stories(mentions, 3).groupBy("shared_stories").count(),
        [(2000, 499_500)],
    )


@pytest.mark.parametrize("edges_per_task", [20, 1000])
def test_connected_components_of_path_star_and_cycle_graphs(
    spark, chance, many_tasks, edges_per_task
):
    nodes = chance.sample([f"N{n}" for n in range(200)] + ["￮", "😀"], 202)
    path = nodes[:130]
    star = nodes[130:190]
    cycle = nodes[190:]
    edges = [
        *pairwise(path),
        *((star[0], node) for node in star),
        *pairwise(cycle + cycle),
    ]
    expected = [
        (node, root)
        for node, root in reference_connected_components(nodes, edges).items()
        if node != root
    ]
    chance.shuffle(edges)
    assert_same_rows(
        connected_components(
            make_df(spark, edges, "a string, b string"), edges_per_task
        ),
        expected,
    )


@pytest.mark.parametrize("hub_links", [10, 1000])
def test_page_rank_on_graphs_with_slow_power_iteration_convergence(
    spark, many_tasks, hub_links
):
    nodes = [f"N{n}" for n in range(120)]
    edges = [(a, b, 3) for a, b in pairwise(nodes[:50])] + [
        ("N50", nodes[n], n) for n in range(51, 110)
    ]
    graph = make_df(spark, [(node,) for node in nodes], "n string"), make_df(
        spark, edges, "a string, b string, w int"
    )
    assert_same_rows(
        page_rank(*graph, hub_links=hub_links), reference_page_rank(nodes, edges)
    )


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_co_mention_groups_and_ranks_match_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    nodes = [
        symbol
        for (symbol,) in collect_sorted_rows(
            run_sql(data_dir, "SELECT DISTINCT symbol FROM news_sentiment")
        )
    ]
    edges = collect_sorted_rows(run_sql(data_dir, CO_MENTIONED_SYMBOLS_SQL))
    roots = reference_connected_components(nodes, edges)
    sizes = Counter(roots.values())
    assert_same_rows(
        co_mention_groups(spark, data_dir),
        [(node, root, sizes[root]) for node, root in roots.items()],
    )
    assert_same_rows(
        co_mention_rank(spark, data_dir), reference_page_rank(nodes, edges)
    )


def test_peer_correlations_match_sql_with_small_block_size(spark, small_dir):
    prices, companies = read_tables(spark, small_dir, "stock_prices", "dim_metadata")
    peers = find_top_correlated_peers(
        compute_returns(prices),
        normalise_sectors(companies.where("sector != ''")),
        block_size=4,
        piece_size=2,
    )
    assert_matches_sql(peers, small_dir, PEER_CORRELATIONS_SQL)


def test_peer_ranking_excludes_zero_variance_overlaps_and_breaks_ties_by_symbol(
    spark, chance
):
    base_returns = [chance.random() for _ in range(10)]
    rows = [
        (symbol, day(n), daily_return)
        for symbol in "ABC"
        for n, daily_return in enumerate(base_returns)
    ]
    rows += [("STEADY", day(n), 7.7 if n < 10 else chance.random()) for n in range(30)]
    rows += [("BRIEF", day(n), chance.random()) for n in range(21, 31)] + [
        ("ALONE", day(-n), n) for n in range(1, 20)
    ]
    rows += [("SPARSE", day(n), chance.random()) for n in [*range(10, 19), 99]]
    returns = make_df(spark, rows, "symbol string, date date, daily_return double")
    peers = find_top_correlated_peers(
        returns, returns.selectExpr("symbol", "'x' AS sector").distinct(), min_days=10
    )
    expected = [
        ("A", 1, "B"),
        ("A", 2, "C"),
        ("B", 1, "A"),
        ("B", 2, "C"),
        ("C", 1, "A"),
        ("C", 2, "B"),
    ]
    assert_same_rows(peers.select("symbol", "place", "peer"), expected)


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_factor_loadings_match_reference_svd(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    returns = run_sql(data_dir, f"{WITH_SERIES_SQL} FROM moves").to_pandas()
    matrix = returns.pivot(index="date", columns="symbol", values="daily_return")
    matrix = matrix.loc[:, (matrix.count() >= 60) & (matrix.std() > 1e-9)]
    expected = reference_factor_loadings((matrix - matrix.mean()) / matrix.std())
    assert_same_rows(market_factor_loadings(spark, data_dir), expected)


def test_leading_factor_converges_with_fewer_basis_vectors_than_dates(
    spark, chance, many_tasks
):
    market_returns = [chance.gauss(0, 3) for _ in range(40)]
    rows = [
        (f"S{s}", day(3 * n), ret + chance.gauss())
        for s in range(25)
        for n, ret in enumerate(market_returns)
        if n != s
    ]
    entries = make_df(spark, rows, "symbol string, date date, value double")
    expected = reference_factor_loadings(
        entries.toPandas().pivot(index="date", columns="symbol", values="value")
    )
    assert_same_rows(compute_leading_factor(entries, basis_cells=160), expected)


def test_exponential_averages_match_recursive_formula_across_batches(
    spark, odd_dir, many_tasks
):
    expected, state = [], defaultdict(dict)

    def update_ema(symbol, span, value):
        prev_ema = state[symbol].get(span, value)
        state[symbol][span] = prev_ema + 2 / (span + 1) * (value - prev_ema)
        return state[symbol][span]

    bars = run_sql(
        odd_dir,
        "SELECT symbol, date, close_price FROM stock_prices WHERE close_price > 0",
    )
    for symbol, date, close in collect_sorted_rows(bars):
        fast = update_ema(symbol, 12, close)
        slow = update_ema(symbol, 26, close)
        expected.append(
            (
                symbol,
                date,
                close,
                fast,
                slow,
                fast - slow,
                update_ema(symbol, 9, fast - slow),
            )
        )
    assert_same_rows(exponential_averages(spark, odd_dir), expected)
