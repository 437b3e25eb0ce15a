"""Iterative graph algorithms implemented with joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame

from trackweave.operators.frames import to_named_columns, null_safe_join
from trackweave.sources.scratch import materialize, materialize_to_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to the minimum node ID in its ``component``.

    The minimum nodes themselves are omitted. The number of large-star and small-star iterations
    (Kiveris et al., 2014) is logarithmic in the path length. The edges of a high-degree node are
    only aggregated or joined, never collected.
    """
    src, dst = edges.columns
    directed_edges = edges.filter(f"{src} != {dst}").selectExpr(
        f"greatest({src}, {dst}) AS node", f"least({src}, {dst}) AS other"
    )
    while True:
        directed_edges = materialize(_small_star(_large_star(directed_edges)))
        if _is_star_forest(directed_edges):
            return directed_edges.withColumnRenamed("other", "component")


def greedy_matching(pairs: DataFrame) -> DataFrame:
    """Greedily match ``a`` to ``b`` one-to-one, in ascending order of ``cost``.

    Each iteration selects every pair that has the lowest cost for both its endpoints. This gives
    the same result as a sequential greedy scan, in a roughly logarithmic number of iterations.
    """
    pairs = materialize(pairs.select("a", "b", "cost"))
    matched = pairs.select("a", "b").limit(0)
    while not pairs.isEmpty():
        best_a = _min_cost_pairs(pairs, "a", "b")
        best_b = _min_cost_pairs(pairs, "b", "a")
        mutual_best = materialize_to_parquet(
            best_a.join(best_b, "pair").select("pair.*")
        )
        remaining = pairs.join(mutual_best, "a", "anti").join(mutual_best, "b", "anti")
        matched = matched.union(mutual_best)
        pairs = materialize(remaining)
    return matched


def _min_cost_pairs(pairs: DataFrame, end: str, other: str) -> DataFrame:
    """Return the lowest-cost ``pair`` per ``end``, dropping the hash used to break ties."""
    best_match_expr = f"min(struct(cost, xxhash64(a, b) AS tie, {other})).{other}"
    best = pairs.groupBy(end).agg(*to_named_columns(**{other: best_match_expr}))
    return best.selectExpr("struct(a, b) AS pair")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    min_neighbours = (
        edges.groupBy("node")
        .agg(*to_named_columns(low="min(other)"))
        .toDF("other", "low")
    )
    joined = null_safe_join(edges, min_neighbours, ["other"], "left")
    return joined.selectExpr("node", "coalesce(low, other) AS other")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(*to_named_columns(low="min(other)"))
    return (
        null_safe_join(edges, min_neighbours, ["node"], "inner")
        .selectExpr("if(other = low, node, other) AS node", "low AS other")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree one."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, other, false) AS (id, points_down)"
    )
    degrees = endpoints.groupBy("id").agg(
        *to_named_columns(n="count(*)", down="bool_or(points_down)")
    )
    return degrees.filter("down AND n > 1").isEmpty()
