"""Distributed maximum-weight bipartite matching, for inputs too large for a single task.

Implements the Hungarian algorithm with iterative joins. Each ``a`` bids for its adjacent ``b``
nodes. The price of a ``b`` is the minimum weight lost by freeing it: its current ``a`` is either
unmatched or reassigned to another ``b``, which must be freed in turn. These alternating paths form
node-disjoint trees, so the best pending bidder of every tree can be matched in the same iteration.
The matching is always optimal for the bidders added so far. Prices never decrease between
iterations, so a bidder with no positive gain can be dropped permanently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from trackweave.operators.frames import derive, to_named_columns
from trackweave.sources.scratch import materialize

_APPEND_MOVE_SQL = "array_append(moves, struct(a, b, weight)) AS moves"


def optimal_matching(edges: DataFrame) -> DataFrame:
    """Return the one-to-one matching of ``a`` to ``b`` that maximises total ``weight``.

    Weights are integers, so that ties are exact. Edges with a null or a non-positive weight are
    ignored. A node's edges are only aggregated or joined, never collected. Each augmentation takes
    one round of joins per move in the longest alternating path.
    """
    edges = materialize(edges.select("a", "b", "weight").dropna().filter("weight > 0"))
    matching, pending = edges.limit(0), edges
    while not (bids := _best_bids(pending, _compute_prices(edges, matching))).isEmpty():
        winning_bids = bids.groupBy("root").agg(
            *to_named_columns(bid="max(struct(gain, moves))")
        )
        moves = materialize(winning_bids.selectExpr("inline(bid.moves)"))
        matching = materialize(
            matching.join(moves, "a", "anti").union(moves.filter("weight > 0"))
        )
        losing_bids = bids.join(moves, "a", "anti")
        if losing_bids.isEmpty():
            break
        pending = edges.join(losing_bids, "a", "semi")
    return matching


def _best_bids(edges: DataFrame, prices: DataFrame) -> DataFrame:
    """Return the best bid (``gain``, ``root``, ``moves``) for each ``a`` with a positive gain."""
    best_bid = f"max(struct(weight - price AS gain, root, {_APPEND_MOVE_SQL}))"
    candidates = edges.join(prices, "b").filter("weight > price")
    return materialize(
        candidates.groupBy("a")
        .agg(*to_named_columns(bid=best_bid))
        .select("a", "bid.*")
    )


def _compute_prices(edges: DataFrame, matching: DataFrame) -> DataFrame:
    """Compute each ``b``'s ``price``, the ``moves`` that free it, and the ``root`` they end at.

    A move of weight 0 leaves its ``a`` unmatched. Each Bellman-Ford iteration extends paths by one
    move, relaxing only from nodes whose price decreased in the previous iteration.
    """
    reassignments = edges.join(matching.toDF("a", "freed", "held_weight"), "a").filter(
        "b != freed"
    )
    reassignments = materialize(reassignments)
    prices = (
        edges.select("b")
        .distinct()
        .join(matching, "b", "left")
        .selectExpr(
            "b",
            "nvl(weight, 0) AS price",
            "true AS fell",
            "b AS root",
            "nvl2(weight, array(struct(a, b, 0 * weight AS weight)), array()) AS moves",
        )
    )
    while True:
        extended_paths = reassignments.join(prices.filter("fell"), "b").selectExpr(
            "freed AS b",
            "price + held_weight - weight AS price",
            "fell",
            "root",
            _APPEND_MOVE_SQL,
        )
        # Break price ties in favour of the existing path, which prevents cycles.
        shortest_path = to_named_columns(chain="min(struct(price, fell, root, moves))")
        paths = derive(prices, fell="false").union(extended_paths)
        prices = materialize(
            paths.groupBy("b").agg(*shortest_path).select("b", "chain.*")
        )
        if prices.filter("fell").isEmpty():
            return prices
