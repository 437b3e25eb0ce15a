"""Test the generic operators against brute-force implementations on synthetic data."""

from __future__ import annotations

import math
import random
from itertools import groupby, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from tests.brute_force import group_rows
from tests.support import assert_rows_equal, create_df, collect_rows
from trackweave.kernel.matching import max_weight_matching
from trackweave.kernel.tracks import seconds_between
from trackweave.operators import spatial
from trackweave.operators.assignment import optimal_matching
from trackweave.operators.graph import connected_components, greedy_matching
from trackweave.operators.ordered import (
    asof_join,
    find_runs,
    with_preceding_aggregates,
    with_lag_lead,
)
from trackweave.operators.spatial import bounding_box_join

SERIES_SCHEMA = "k STRING, seq BIGINT, ts_us BIGINT, v INT"
SMALL_BLOCK_EXPR = "shiftright(seq, 3)"


def generate_series(seed: int) -> list[dict]:
    """Generate ordered rows for three keys (one null) with gaps, duplicate timestamps and null values."""
    rng = random.Random(seed)
    return [
        dict(
            k=key,
            seq=seq,
            ts_us=rng.randint(-400, 400),
            v=rng.choice([None, 1, 1, 1, 1, 2]),
        )
        for key, count in [("a", 150), (None, 30), ("b", 1)]
        for seq in sorted(rng.sample(range(-100, 100), count))
    ]


def test_lag_lead_crosses_block_boundaries(spark):
    rows, expected = generate_series(1), []
    for group in group_rows(rows, "k").values():
        values = [None, *(row["v"] for row in group), None]
        expected += [
            dict(row, before=values[i], after=values[i + 2])
            for i, row in enumerate(group)
        ]
    shifts = dict(previous={"before": "v"}, following={"after": "v"})
    result = with_lag_lead(
        create_df(spark, rows, SERIES_SCHEMA),
        ["k"],
        ["seq"],
        SMALL_BLOCK_EXPR,
        **shifts,
    )
    assert_rows_equal(collect_rows(result), expected, "k seq")


def test_preceding_aggregates_cross_block_boundaries(spark):
    rows, expected = generate_series(2), []
    for group in group_rows(rows, "k").values():
        for i, row in enumerate(group):
            preceding = [other["v"] for other in group[:i] if other["v"]]
            expected.append(
                dict(row, sum=sum(preceding), top=max(preceding, default=None))
            )
    aggregates = dict(total={"sum": "v"}, greatest={"top": "v"})
    result = with_preceding_aggregates(
        create_df(spark, rows, SERIES_SCHEMA),
        ["k"],
        ["seq"],
        SMALL_BLOCK_EXPR,
        **aggregates,
    )
    assert_rows_equal(collect_rows(result), expected, "k seq")


def test_runs_are_merged_across_blocks(spark):
    rows, expected = generate_series(3), []
    for key, group in group_rows(rows, "k").items():
        for label, members in groupby(group, lambda row: row["v"]):
            run = list(members)
            bounds = dict(
                start=run[0]["seq"], end=run[-1]["seq"], is_final=run[-1] is group[-1]
            )
            expected.append(
                dict(
                    bounds,
                    k=key,
                    v=label,
                    n_rows=len(run),
                    top=max(r["ts_us"] for r in run),
                )
            )
    runs = find_runs(
        create_df(spark, rows, SERIES_SCHEMA),
        ["k"],
        ["seq"],
        SMALL_BLOCK_EXPR,
        "v",
        greatest={"top": "ts_us"},
    )
    result = runs.selectExpr(
        "* EXCEPT (first, last)", "first.seq AS start", "last.seq AS end"
    )
    assert_rows_equal(collect_rows(result), expected, "k start")


@pytest.mark.parametrize(
    ("direction", "low", "high"),
    [("backward", -3, 0), ("forward", 0, 3), ("nearest", -3, 3)],
)
def test_asof_join_finds_closest_row(spark, direction, low, high):
    left = generate_series(4)
    right = generate_series(5)
    expected = []
    for row in left:
        deltas = [
            (other["ts_us"] - row["ts_us"], other["seq"])
            for other in right
            if other["k"] == row["k"]
        ]
        ranked = sorted(
            (abs(delta), seq) for delta, seq in deltas if low <= delta <= high
        )
        expected.append(dict(row, partner=ranked[0][1] if ranked else None))
    result = asof_join(
        create_df(spark, left, SERIES_SCHEMA),
        create_df(spark, right, SERIES_SCHEMA),
        ["k"],
        "ts_us",
        3,
        direction,
    )
    assert_rows_equal(
        collect_rows(result.withColumn("partner", result["partner.seq"])),
        expected,
        "k seq",
    )


@pytest.mark.parametrize("few_points", [0, 72, 300])
@pytest.mark.parametrize("uniform", [False, True])
def test_bounding_box_join_returns_each_match_once(spark, uniform, few_points):
    rng = random.Random(6)
    rows = [
        dict(
            id=i,
            k=i % 2,
            ts_us=rng.randint(-20, 20),
            x=rng.choice([rng.randint(-9, 9) / 2, rng.uniform(-9, 9), 1e300]),
            y=rng.uniform(-9, 9),
            r=2.0 if uniform else rng.choice([0.01, 0.5, 2.0, 7.0, 1e6, math.inf]),
        )
        for i in range(300)
    ]
    df = create_df(
        spark, rows, "id INT, k INT, ts_us BIGINT, x DOUBLE, y DOUBLE, r DOUBLE"
    )
    coord_columns = ("x", "y")
    half_widths = 2.0 if uniform else ("r", "2")
    box_kwargs = dict(
        centre=coord_columns,
        reach=half_widths,
        position=coord_columns,
        after_us=(-3, 7),
    )
    pairs = bounding_box_join(df, df, ["k"], **box_kwargs, few_points=few_points)
    expected = [
        (a["id"], b["id"])
        for a in rows
        for b in rows
        if a["k"] == b["k"] and -3 <= b["ts_us"] - a["ts_us"] <= 7
        if abs(a["x"] - b["x"]) <= a["r"] and abs(a["y"] - b["y"]) <= 2
    ]
    assert (
        sorted(map(tuple, pairs.select("origin.id", "point.id").collect())) == expected
    )


@pytest.mark.parametrize("most_crowded", [1, 100])
def test_dense_time_bucket_always_uses_grid_join(spark, monkeypatch, most_crowded):
    original_in_cells = spatial._in_cells
    grid_keys = set()

    def in_cells_spy(boxes, points, *args):
        grid_keys.update(row.k for row in points.select("k").collect())
        return original_in_cells(boxes, points, *args)

    monkeypatch.setattr(spatial, "_in_cells", in_cells_spy)
    monkeypatch.setattr(spatial, "_MAX_CROWDED_SLOTS", most_crowded)
    edge_cases = [
        (2, 0, 0.0),
        (2, 0, 0.0),
        (None, 0, 0.0),
        (2, None, 0.0),
        (2, 0, None),
        (2, 0, math.nan),
    ]
    df = create_df(
        spark,
        [(1, 0, 9.0 * i) for i in range(9)] + edge_cases,
        "k INT, ts_us LONG, x DOUBLE",
    )
    box_kwargs = dict(
        centre=("x", "x"), reach=("1", "1"), position=("x", "x"), after_us=(0, 5)
    )
    pairs = bounding_box_join(df, df, ["k"], **box_kwargs, few_points=4)
    assert sorted(row.k for row in pairs.collect()) == [1] * 9 + [2] * 4
    assert grid_keys == ({1, 2, None} if most_crowded == 1 else {1})


def test_greedy_matching_follows_cost_order_with_ties_duplicates_and_nulls(spark):
    rng = random.Random(8)
    rows = [(rng.randrange(12), rng.randrange(12), rng.randrange(3)) for _ in range(40)]
    edge_cases = [(None, 20, 0), (20, None, 0), (21, 21, None), (21, 22, 0)]
    pairs = create_df(spark, rows + rows[:5] + edge_cases, "a LONG, b LONG, cost INT")
    expected = {}
    for a, b, *_ in (
        pairs.selectExpr("*", "xxhash64(a, b) AS tie").sort("cost", "tie").collect()
    ):
        if a not in expected and b not in expected.values():
            expected[a] = b
    matched = greedy_matching(pairs).collect()
    assert len(matched) == len(expected) and dict(matched) == expected
    assert greedy_matching(pairs.limit(0)).isEmpty()


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    chain = random.Random(7).sample(range(100), 100)
    edges = [
        *pairwise(chain),
        *((500, leaf) for leaf in range(200, 300)),
        (-1, -2),
        (-2, -1),
        (-9, -9),
    ]
    result = connected_components(
        spark.createDataFrame(edges, "a BIGINT, b BIGINT")
    ).collect()
    expected = {-1: -2} | dict.fromkeys(range(1, 100), 0)
    expected |= dict.fromkeys([*range(201, 300), 500], 200)
    assert sorted(map(tuple, result)) == sorted(expected.items())


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.dictionaries(
        st.tuples(st.integers(0, 6), st.integers(0, 6)),
        st.integers(0, 9) | st.floats(0, 9),
    )
)
def test_matching_is_one_to_one_and_optimal(scores):
    left, right = np.array(list(scores), dtype=np.int64).reshape(-1, 2).T
    weights = np.array(list(scores.values()), dtype=float)
    is_matched = max_weight_matching(left, right, weights)
    assert len(set(left[is_matched])) == len(set(right[is_matched])) == is_matched.sum()
    adjacency = [
        {b: value for (a, b), value in scores.items() if a == i} for i in range(7)
    ]
    assert weights[is_matched].sum() == pytest.approx(
        brute_force.max_matching_score(adjacency)
    )


def test_distributed_matching_is_one_to_one_and_optimal(spark):
    rng = random.Random(8)
    rows = []
    expected_totals = {}
    for subgraph_id in range(150):
        nodes, max_weight = range(10 * subgraph_id, 10 * subgraph_id + 5), rng.choice(
            [1, 3, 10**12]
        )
        adjacency = [
            {b: rng.randint(1, max_weight) for b in rng.sample(nodes, 3)} for _ in nodes
        ]
        rows += [
            (a, *edge) for a, edges in zip(nodes, adjacency) for edge in edges.items()
        ]
        expected_totals[subgraph_id] = brute_force.max_matching_score(adjacency)
    edge_cases = [
        *rows[:20],
        (None, 1, 10**13),
        (1, None, 10**13),
        (-1, -1, None),
        (-2, -2, 0),
    ]
    matched = optimal_matching(
        create_df(spark, rows + edge_cases, "a INT, b INT, weight BIGINT")
    ).collect()
    assert set(map(tuple, matched)) <= set(rows)
    assert (
        len({row.a for row in matched})
        == len({row.b for row in matched})
        == len(matched)
    )
    by_subgraph = group_rows(matched, lambda row: row.a // 10)
    assert {
        key: sum(row.weight for row in group) for key, group in by_subgraph.items()
    } == expected_totals
    assert optimal_matching(
        create_df(spark, [], "a INT, b INT, weight BIGINT")
    ).isEmpty()


@settings(deadline=None, database=None)
@given(*[st.integers(-(2**63), 2**63 - 1)] * 2)
def test_seconds_between_avoids_overflow_and_precision_loss(start, end):
    assert (
        seconds_between(np.array([start]), np.array([end]))[0]
        == float(end - start) / 1e6
    )
