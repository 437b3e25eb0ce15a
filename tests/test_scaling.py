"""Scalability tests for physical plans, partitioning and skew handling."""

from __future__ import annotations

from itertools import pairwise

import pytest

from tests import brute_force
from tests.support import assert_rows_equal, simulate_readings, create_df, collect_rows
from trackweave.operators.frames import null_safe_join
from trackweave.operators.paths import simplify_tracks
from trackweave.operators.skew import PIECE_COLUMN, compute_key_stats, tasks_for
from trackweave.operators.stations import with_station
from trackweave.operators.tracking import Tracker
from trackweave.plans import fleet, history, ingest, quality, traffic


def get_executed_plan(df) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan")[0]
    )


@pytest.fixture(scope="module")
def plan_of(spark, data_root):
    return lambda query: get_executed_plan(query(spark, str(data_root / "sf0.001")))


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (ingest.parse_readings, 1),
        (fleet.init_from_radar, 1),
        (fleet.project_motion, 0),
        (fleet.to_radar_frame, 0),
    ],
)
def test_native_queries_avoid_python_udfs_and_extra_shuffles(plan_of, query, shuffles):
    plan = plan_of(query)
    assert "Python" not in plan and "Arrow" not in plan
    assert plan.count("- Exchange") == shuffles


def test_filtering_parsed_lines_does_not_reparse(plan_of):
    assert plan_of(ingest.lidar_readings).count("split(") == 1


def test_tracking_shuffles_once_and_prunes_unused_columns(plan_of):
    plan = plan_of(history.track_batch)
    assert plan.count("- Exchange") == 1
    assert "px_gt" not in plan and "received_at" not in plan


@pytest.mark.parametrize(
    "query", [traffic.resample_tracks, traffic.track_summary, quality.forecast_backtest]
)
def test_tracking_filter_runs_once_without_joins(plan_of, query):
    plan = plan_of(query)
    assert plan.count("MapInArrow") == 1
    assert "Join" not in plan


def test_aqe_skew_join_does_not_split_tracks(spark, as_if_large):
    rows = simulate_readings(1, 500) + [
        row for key in range(2, 40) for row in simulate_readings(key, 3)
    ]
    tracks_df = create_df(spark, [(key, 7, None) for key in range(40)], "tracks")
    estimates_df = Tracker(task_rows=4000).estimates(
        with_station(create_df(spark, rows), tracks_df)
    )
    assert "skew=true" in get_executed_plan(estimates_df)
    assert_rows_equal(
        collect_rows(estimates_df),
        brute_force.flat(brute_force.run_all_tracks(rows)),
        "track_id seq",
    )


def test_aqe_splits_hot_key_when_joined_with_own_aggregate(spark, as_if_large):
    df = spark.range(30_000).selectExpr("if(id % 3 = 0, NULL, id % 1000) AS k", "id")
    assert "skew=true" in get_executed_plan(
        null_safe_join(df, df.groupBy("k").count(), ["k"], "left")
    )


def test_hot_key_is_split_into_ordered_bounded_chunks(spark):
    df = spark.range(90_000).selectExpr(
        "if(id % 3 = 0, NULL, id % 1000) AS k", "id * id AS seq"
    )
    hot_keys = compute_key_stats(df, ["k"], task_rows=100).hot
    assert hot_keys.excluded_from(df).count() == 60_000
    chunked_rows = sorted(
        collect_rows(hot_keys.cut(hot_keys.taken_from(df), ["seq"])),
        key=lambda row: row["seq"],
    )
    assert len(chunked_rows) == 30_000
    assert all(a[PIECE_COLUMN] <= b[PIECE_COLUMN] for a, b in pairwise(chunked_rows))
    assert (
        max(map(len, brute_force.group_rows(chunked_rows, PIECE_COLUMN).values()))
        <= 150
    )


def test_task_count_scales_before_task_size(spark):
    assert tasks_for(spark, 0, 1000) == tasks_for(spark, 10, 1000) == 2
    assert 10**12 / tasks_for(spark, 10**12, 500_000) == pytest.approx(
        8_000_000, rel=0.01
    )


def test_long_path_is_simplified_in_chunks_within_tolerance(spark):
    path_df = spark.range(3000).selectExpr(
        "1L AS track_id",
        "id AS seq",
        "id AS ts_us",
        "9 * cos(id / 50) AS px",
        "id / 90 AS py",
    )
    rows = sorted(
        collect_rows(simplify_tracks(path_df, task_rows=1000)),
        key=lambda row: row["seq"],
    )
    points = [complex(row["px"], row["py"]) for row in rows]
    retained_seqs = [row["seq"] for row in rows if row["kept"]]
    assert (len(rows), retained_seqs[0], retained_seqs[-1]) == (3000, 0, 2999)
    assert {999, 1000, 1999, 2000} <= set(retained_seqs)
    assert_rows_equal(
        collect_rows(simplify_tracks(path_df.repartition(3), task_rows=1000)),
        rows,
        "seq",
    )
    assert len(retained_seqs) <= 2 * len(brute_force.douglas_peucker(points, 0.5))
    for start, end in pairwise(retained_seqs):
        for point in points[start:end]:
            assert (
                brute_force.distance_to_segment(point, points[start], points[end])
                <= 0.5
            )
