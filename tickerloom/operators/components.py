"""Connected components of an undirected graph.

Edges are rewired towards smaller nodes until every component is a star rooted at its minimum node. The large-star and
small-star steps (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014) converge in a polylogarithmic
number of iterations, even for a long chain. Before each iteration, every task also contracts bounded batches of
edges in memory, which eliminates most edges without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.operators.joins import join_skewed
from tickerloom.session import materialize, pickle_module_by_value

pickle_module_by_value(__name__)

EDGES_PER_TASK = 250_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each non-root `node` with the minimum node of its component as `root`.

    `edges` must have two columns of the same type, string or numeric, with no nulls.
    """
    edges = edges.toDF("node", "root")
    while True:
        edges = materialize(edges)
        coalesced = edges.coalesce(1 + edges.count() // edges_per_task)
        contracted = coalesced.mapInPandas(
            lambda batches: _contract_to_stars(
                _coalesce_batches(batches, edges_per_task)
            ),
            edges.schema,
        )
        edges = materialize(contracted)
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges)).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple outgoing edges, or both an outgoing and an incoming edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (name, points)")
    return (
        endpoints.groupBy("name")
        .agg(F.expr("any(points) AND count(*) > 1 AS tangled"))
        .where("tangled")
        .isEmpty()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node of its neighbourhood."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "smallest")
    return join_skewed(edges, min_neighbours, "root", "left").selectExpr(
        "node", "coalesce(smallest, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    joined = join_skewed(edges, min_neighbours, "node")
    return joined.selectExpr(
        "IF(root = smallest, node, root) AS node", "smallest AS root"
    )


def _coalesce_batches(
    batches: Iterator[pd.DataFrame], min_rows: int
) -> Iterator[pd.DataFrame]:
    """Concatenate consecutive batches until they reach `min_rows` rows. The last batch may be smaller."""
    buffer: list[pd.DataFrame] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= min_rows:
            yield pd.concat(buffer)
            buffer = []
    if buffer:
        yield pd.concat(buffer)


def _contract_to_stars(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Contract each batch of edges into stars with the same connectivity, directed from larger to smaller nodes."""
    for batch in batches:
        codes, nodes = pd.factorize(batch.to_numpy().ravel(), sort=True)
        endpoints = codes.reshape(-1, 2)
        parent = np.arange(len(nodes))
        while (parent[endpoints[:, 0]] != parent[endpoints[:, 1]]).any():
            roots = parent[endpoints]
            np.minimum.at(parent, roots.max(axis=1), roots.min(axis=1))
            while (parent != parent[parent]).any():
                parent = parent[parent]
        is_non_root = parent != np.arange(len(nodes))
        yield pd.DataFrame(
            {"node": nodes[is_non_root], "root": nodes[parent[is_non_root]]}
        )
