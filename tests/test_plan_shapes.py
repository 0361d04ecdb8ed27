"""Tests for the physical plan properties that determine query scalability."""

import re
from types import SimpleNamespace

import pytest

from tickerloom.cli import find_queries
from tickerloom.operators.joins import broadcast_if_small, join_skewed
from tickerloom.session import get_shared_dir

QUERIES = find_queries()


@pytest.fixture
def plan_of(spark, small_dir, capsys, many_tasks):
    """Return a function that captures a query's physical plan as if its tables were too large to broadcast."""

    def explain(name: str) -> str:
        QUERIES[name](spark, small_dir).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("invalid_price_bars", 0),
        ("daily_returns", 1),
        ("moving_averages", 1),
        ("rolling_volatility", 1),
        ("cumulative_return", 1),
        ("period_bars", 1),
        ("sma_crossovers", 1),
        ("max_drawdown", 1),
        ("stale_price_runs", 1),
        ("exponential_averages", 1),
        ("price_anomaly_scores", 1),
    ],
)
def test_per_symbol_queries_shuffle_at_most_once(plan_of, name, shuffles):
    assert plan_of(name).count("Exchange") == shuffles


@pytest.mark.parametrize(
    "name",
    [
        "top_movers",
        "sector_index",
        "peer_correlations",
        "stock_screener",
        "volume_spike_news",
        "orphan_symbols",
    ],
)
def test_unbounded_tables_avoid_forced_broadcasts_and_cross_joins(plan_of, name):
    assert not re.search("Broadcast|Cartesian", plan_of(name))


@pytest.mark.parametrize(
    "name", ["top_movers", "filing_restatements", "stock_screener"]
)
def test_window_group_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of(name))


def test_scans_use_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("max_drawdown")
    assert "GreaterThan(close_price,0.0)" in plan
    assert "ReadSchema: struct<symbol:string,date:date,close_price:double>" in plan
    assert "body" not in plan_of("latest_snapshots")


def test_json_parsing_is_not_duplicated_in_filters(plan_of):
    assert not re.search(r"Filter .*from_json", plan_of("price_revisions"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_splits_partition_when_lookup_is_grouped_by_join_key(
    spark, configure, many_tasks, capsys, how
):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    skewed_df = spark.range(20_000, numPartitions=8).selectExpr(
        "IF(id % 10 = 0, id, 0) AS key", "id"
    )
    for join_fn, expect_skew_join in [
        (type(skewed_df).join, False),
        (join_skewed, True),
    ]:
        joined = join_fn(skewed_df, skewed_df.groupBy("key").count(), "key", how)
        joined.collect()
        joined.explain()
        assert ("skew=true" in capsys.readouterr().out) == expect_skew_join


@pytest.mark.parametrize(
    "limit, join", [(10, "BroadcastHashJoin"), (9, "SortMergeJoin")]
)
def test_broadcast_if_small_respects_row_limit(spark, capsys, limit, join):
    spark.range(10**9).join(broadcast_if_small(spark.range(10), limit), "id").explain()
    assert join in capsys.readouterr().out


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
