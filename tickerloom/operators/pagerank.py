"""Weighted PageRank of an undirected graph, implemented with joins and aggregations.

Up to a common factor the scores solve the linear system `mass = 1 + damping * incoming(mass)`. On an undirected graph
its eigenvalues are real and within `damping` of 1, so Chebyshev iteration reaches full precision in about a third of
the iterations that plain power iteration needs. A node's neighbours are never collected into a single row or task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.operators.joins import join_skewed
from tickerloom.session import materialize

# Order of the Chebyshev steps in one cycle. Alternating large and small steps limits rounding error.
STEP_ORDER = (0, 15, 7, 8, 3, 12, 4, 11, 1, 14, 6, 9, 2, 13, 5, 10)
STEPS_PER_CHECKPOINT = 8
MAX_CYCLES = 40

# A node with a degree above this is a hub, and its edges are split across tasks to avoid skew.
HUB_DEGREE_THRESHOLD = 1_000_000


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    hub_links: int = HUB_DEGREE_THRESHOLD,
) -> DataFrame:
    """Return each `node` with its `link_count` and `score`. Isolated nodes distribute their score over all nodes.

    `nodes` has one column of distinct node IDs. `edges` has two node ID columns and a weight, with one row per edge.
    """
    directed_edges = materialize(
        edges.toDF("a", "b", "weight").selectExpr(
            "stack(2, a, b, b, a) AS (node, target)", "weight"
        )
    )
    degrees = directed_edges.groupBy("node").agg(
        F.count("*").alias("link_count"), F.sum("weight").alias("strength")
    )
    transitions = join_skewed(directed_edges, degrees, "node").selectExpr(
        "node", "target", "weight / strength AS share"
    )
    self_loops = degrees.selectExpr("node", "node AS target", "double(NULL) AS share")
    has_hubs = not degrees.where(f"link_count > {hub_links}").isEmpty()
    masses = _solve(
        materialize(transitions.unionByName(self_loops)), damping, tolerance, has_hubs
    )

    all_nodes = materialize(
        nodes.toDF("node")
        .join(masses.join(degrees, "node"), "node", "left")
        .selectExpr(
            "node", "coalesce(link_count, 0) AS link_count", "coalesce(mass, 1) AS mass"
        )
    )
    return all_nodes.select(
        "node",
        "link_count",
        (F.col("mass") / all_nodes.agg(F.sum("mass")).scalar()).alias("score"),
    )


def _solve(
    transitions: DataFrame, damping: float, tolerance: float, has_hubs: bool
) -> DataFrame:
    """Iterate until every node's residual, relative to its mass, is within `tolerance`.

    Each node also has a self-loop with a null share, which carries its previous mass through the same join. The
    aggregation leaves the masses partitioned by the next join key, so a step takes one shuffle, or two with hubs.
    """
    join = (
        join_skewed
        if has_hubs
        else lambda df, lookup, on: df.join(lookup.hint("shuffle_hash"), on)
    )
    masses = transitions.where("share IS NULL").selectExpr(
        "node", f"{1 / (1 - damping)}D AS mass"
    )
    previous_mass_sql = "sum(IF(share IS NULL, mass, 0))"
    residual_sql = f"1 + {damping}D * sum(share * mass) - {previous_mass_sql}"
    for _ in range(MAX_CYCLES):
        for iteration, step in enumerate(STEP_ORDER, 1):
            step_size = 1 / (
                1 - damping * math.cos(math.pi * (step + 0.5) / len(STEP_ORDER))
            )
            masses = (
                join(transitions, masses, "node")
                .groupBy(F.col("target").alias("node"))
                .agg(
                    F.expr(
                        f"{previous_mass_sql} + {step_size}D * ({residual_sql}) AS mass"
                    ),
                    F.expr(f"{residual_sql} AS residual"),
                )
            )
            if iteration % STEPS_PER_CHECKPOINT == 0:
                masses = materialize(masses)
        if masses.where(f"abs(residual) > {tolerance} * mass").isEmpty():
            return masses.drop("residual")
    raise ArithmeticError(f"PageRank did not reach a tolerance of {tolerance}.")
