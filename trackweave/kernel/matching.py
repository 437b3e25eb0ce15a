"""Maximum-weight bipartite matching."""

from __future__ import annotations

import heapq
from collections import defaultdict

import numpy as np

_UNMATCHED = -1


def max_weight_matching(
    left: np.ndarray, right: np.ndarray, score: np.ndarray
) -> np.ndarray:
    """Return a mask of the (left, right) edges in the one-to-one matching with maximum total score.

    Scores must be non-negative.
    """
    selected = _occurs_once(left) & _occurs_once(right)
    conflicting_edges = np.flatnonzero(~selected)
    solver = _HungarianSolver(
        *(column[conflicting_edges].tolist() for column in (left, right, score))
    )
    selected[conflicting_edges[solver.settle()]] = True
    return selected


def _occurs_once(ids: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(ids, return_inverse=True, return_counts=True)
    return counts[inverse] == 1


class _HungarianSolver:
    """Hungarian algorithm on a sparse edge list, with dual variables (prices) on right nodes."""

    def __init__(self, left: list[int], right: list[int], score: list[float]) -> None:
        self.left = left
        self.right = right
        self.score = score
        self.options = defaultdict(list)
        for edge, left_id in enumerate(left):
            self.options[left_id].append(edge)
        self.price = defaultdict(float)
        self.pair_of_left, self.pair_of_right = {}, {}

    def settle(self) -> list[int]:
        """Add left nodes one at a time, keeping the matching optimal, and return its edges."""
        for left_id in self.options:
            self._shift(*self._cheapest_chain(left_id))
        return list(self.pair_of_left.values())

    def _cheapest_chain(self, left_id: int) -> tuple[int, int, dict[int, int]]:
        """Find the shortest augmenting path from ``left_id`` using Dijkstra's algorithm.

        Returns the last left node on the path, its new edge (or ``_UNMATCHED``), and the
        predecessor edge of each visited right node. Increases prices to preserve optimality.
        """
        queue = []
        cost = 0.0
        cost_by_right = {}
        predecessors = {}
        while True:
            heapq.heappush(queue, (cost, _UNMATCHED, left_id))
            for edge in self.options[left_id]:
                heapq.heappush(queue, (cost - self._profit(edge), edge, left_id))
            cost, edge, left_id = heapq.heappop(queue)
            while edge != _UNMATCHED and self.right[edge] in predecessors:
                cost, edge, left_id = heapq.heappop(queue)
            if edge == _UNMATCHED or self.right[edge] not in self.pair_of_right:
                break
            cost_by_right[self.right[edge]], predecessors[self.right[edge]] = cost, edge
            matched_edge = self.pair_of_right[self.right[edge]]
            left_id = self.left[matched_edge]
            cost = cost + self._profit(matched_edge)
        for right_id, right_cost in cost_by_right.items():
            self.price[right_id] += cost - right_cost
        return left_id, edge, predecessors

    def _shift(self, left_id: int, edge: int, predecessors: dict[int, int]) -> None:
        while True:
            previous_edge = self.pair_of_left.pop(left_id, _UNMATCHED)
            if edge != _UNMATCHED:
                self.pair_of_left[left_id] = self.pair_of_right[self.right[edge]] = edge
            if previous_edge == _UNMATCHED:
                return
            edge = predecessors[self.right[previous_edge]]
            left_id = self.left[edge]

    def _profit(self, edge: int) -> float:
        return self.score[edge] - self.price[self.right[edge]]
