"""Tests that Python worker memory stays bounded regardless of track length or count."""

from __future__ import annotations

import re
import tracemalloc
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from tests.support import create_df, collect_rows
from trackweave.jobs.archive import export_report
from trackweave.operators import accuracy, frames, long_tracks, skew, tracking
from trackweave.operators.tracking import Tracker
from trackweave.schemas import TRUE_POSITION_COLUMNS
from trackweave.sources.reports import read_track_csv
from trackweave.streaming.batches import Batch

N_ROWS = 160_000


@pytest.fixture(autouse=True)
def small_workers(monkeypatch):
    def map_groups(sorted_df, keys, func, *args, **kwargs):
        def apply_with_row_limit(chunk):
            if len(chunk) > N_ROWS // 2:
                raise MemoryError(f"{len(chunk)} rows at once")
            return func(chunk)

        return frames.map_groups(sorted_df, keys, apply_with_row_limit, *args, **kwargs)

    for module in (tracking, long_tracks):
        monkeypatch.setattr(module, "map_groups", map_groups)


def simulate_circular_track(spark, track_id_expr: str = "1L"):
    """Simulate noise-free lidar readings of an object moving in a circle, initially along x."""
    px = "45 + 11 * sin(id / 80)"
    py = "11 * cos(id / 80)"
    return spark.range(N_ROWS).selectExpr(
        f"{track_id_expr} AS track_id",
        "id AS seq",
        "id * 100000 AS ts_us",
        "nullif('L', string(id)) AS sensor_type",
        f"array({px}, {py}) AS z",
        f"{px} AS px_gt",
        f"{py} AS py_gt",
    )


def test_long_track_is_fully_scored_with_bounded_memory(spark):
    estimates = Tracker().estimates(
        simulate_circular_track(spark), ["px", "py"], TRUE_POSITION_COLUMNS
    )
    [worst_track] = collect_rows(
        accuracy.worst_tracks(estimates, create_df(spark, [(1, 7, None)], "tracks"))
    )
    assert worst_track["n_scored"] == N_ROWS and worst_track["max_error"] < 0.5


def test_many_short_tracks_in_one_task_are_filtered_in_chunks(spark):
    tracker = Tracker(["chain"])
    readings = simulate_circular_track(spark, "id div 5").withColumnRenamed(
        "track_id", "chain"
    )
    single_task_workload = tracker.workload(readings)._replace(n_tasks=1)
    estimates = tracker.map_filtered(
        single_task_workload, lambda result: result.estimates(["seq"], []), "seq long"
    )
    assert estimates.count() == N_ROWS


def test_long_track_is_fully_exported_with_bounded_memory(spark, tmp_path):
    export_report(
        simulate_circular_track(spark), f"{tmp_path}/report", f"{tmp_path}/quarantine"
    )
    report = read_track_csv(spark, f"{tmp_path}/report").filter(
        "hypot(px - p1, py - p2) < 0.5"
    )
    assert report.selectExpr("count(*)", "count(DISTINCT seq)").first() == (
        N_ROWS,
        N_ROWS,
    )


def test_single_track_backlog_updates_state_with_bounded_memory(spark, tmp_path):
    states = []
    backlog = Batch(simulate_circular_track(spark), "backlog", str(tmp_path))
    backlog.process(
        lambda batch: states.extend(collect_rows(batch.track(outputs=()).states))
    )
    assert [(row["seq"], row["n_readings"]) for row in states] == [(N_ROWS - 1, N_ROWS)]


def test_short_tracks_resume_from_states_with_bounded_memory(spark, monkeypatch):
    def map_groups(sorted_df, keys, func, schema, **limits):
        def measure_peak_memory(chunk):
            tracemalloc.start()
            n_applied, (_, peak_bytes) = (
                len(func(chunk)),
                tracemalloc.get_traced_memory(),
            )
            tracemalloc.stop()
            return pa.table({"n_applied": [n_applied], "peak": [peak_bytes]})

        return frames.map_groups(
            sorted_df, keys, measure_peak_memory, "n_applied long, peak long", **limits
        )

    monkeypatch.setattr(tracking, "map_groups", map_groups)
    tracker = Tracker()
    readings = simulate_circular_track(spark, "id div 2")
    states = readings.filter("seq % 2 = 0").selectExpr(
        "track_id",
        "bigint(NULL) AS seq",
        "ts_us",
        "array(px_gt, py_gt, 0D, 0D, 0D) AS x",
        "transform(sequence(0, 24), i -> double(i % 6 = 0)) AS cov",
    )
    single_task_workload = tracker.workload(readings, states=states)._replace(n_tasks=1)
    chunk_stats = tracker.map_filtered(
        single_task_workload, lambda result: result.estimates(["seq"], []), "seq long"
    )
    n_applied, peak_bytes = chunk_stats.selectExpr(
        "sum(n_applied)", "max(peak)"
    ).first()
    assert n_applied == N_ROWS and peak_bytes < 25e6


@pytest.mark.parametrize("batch_rows", [1, 7, 1000])
def test_chunking_applies_row_and_group_limits_without_splitting_groups(batch_rows):
    group_sizes = {
        None: 3,
        1: 6,
        2: 25,
        **dict.fromkeys(range(3, 12), 1),
        12: 9,
        13: 10,
        14: 2,
    }
    keys = [key for key, size in group_sizes.items() for _ in range(size)]
    table = pa.table({"key": keys, "place": range(len(keys))})
    chunks = list(
        frames._iter_group_chunks(table.to_batches(batch_rows), ["key"], 10, 4)
    )
    assert [len(chunk) for chunk in chunks] == [9, 25, 4, 4, 10, 10, 2]
    assert pa.concat_tables(chunks) == table


def test_export_respects_row_limit_with_multiple_segments_per_task(
    spark, tmp_path, monkeypatch
):
    row_limit = 2_000

    def map_groups(sorted_df, keys, func, *args, **kwargs):
        def apply_with_row_limit(chunk):
            if len(chunk) > 1.5 * row_limit:
                raise MemoryError(f"{len(chunk)} rows at once")
            return func(chunk)

        return frames.map_groups(sorted_df, keys, apply_with_row_limit, *args, **kwargs)

    monkeypatch.setattr(long_tracks, "map_groups", map_groups)
    monkeypatch.setattr(skew, "tasks_for", lambda *_, **__: 2)
    readings = simulate_circular_track(spark).filter("seq < 16000")
    tracker = Tracker(held_rows=row_limit)
    export_report(readings, f"{tmp_path}/report", f"{tmp_path}/quarantine", tracker)
    report = read_track_csv(spark, f"{tmp_path}/report").filter(
        "hypot(px - p1, py - p2) < 0.5"
    )
    assert report.selectExpr("count(*)", "count(DISTINCT seq)").first() == (
        16_000,
        16_000,
    )


def test_chunk_result_is_released_before_next_chunk_runs(spark):
    padding_bytes = 1000

    def make_padded_result(chunk):
        allocated_bytes = pa.repeat(pa.total_allocated_bytes(), len(chunk))
        return pa.table(
            {
                "held": allocated_bytes,
                "padding": pa.repeat(bytes(padding_bytes), len(chunk)),
            }
        )

    df = spark.range(N_ROWS, numPartitions=1)
    schema = "held long, padding binary"
    result = frames.map_groups(
        df, ["id"], make_padded_result, schema, chunk_rows=N_ROWS // 2
    )
    n_rows, growth_bytes = result.selectExpr(
        "count(*)", "max(held) - min(held)"
    ).first()
    assert (
        n_rows == N_ROWS
        and growth_bytes < 1.5 * padding_bytes * frames.OUTPUT_BATCH_ROWS
    )


def mb_kept_after_a_task() -> float:
    """Run a task in this process and return the growth in resident memory, in MB.

    The task fragments the heap by retaining a few arrays among 128 MB of temporaries.
    """

    def get_rss_mb() -> float:
        return (
            int(
                re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1]
            )
            / 1024
        )

    def fragment_heap(chunk):
        arrays = [np.ones(8000) for _ in range(2000)]
        retained_arrays.extend(arrays[99::100])
        return chunk

    retained_arrays, mock_df = [], Mock(dtypes=[])
    mock_df.withColumns().mapInArrow = lambda task, schema: task
    task = frames.map_groups(mock_df, ["key"], fragment_heap, "key long")
    batches = [pa.record_batch({"key": [1, 2]})]
    baseline_mb = get_rss_mb()
    assert list(task(iter(batches))) == batches
    return get_rss_mb() - baseline_mb


def test_worker_returns_freed_memory_to_os_between_micro_batches():
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        assert pool.submit(mb_kept_after_a_task).result() < 40
