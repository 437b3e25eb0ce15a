"""Tests for streaming operators on synthetic data, with worst-case batch boundaries and restarts."""

from __future__ import annotations

from functools import partial
from pathlib import Path

import pytest

from tests import brute_force
from tests.support import (
    START_US,
    assert_rows_equal,
    simulate_readings,
    create_df,
    micros_to_datetime,
    make_reading,
    collect_rows,
    make_state,
)
from trackweave.jobs import feed, live
from trackweave.operators.long_tracks import LongTracks
from trackweave.operators.tracking import Tracker
from trackweave.schemas import TABLE_SCHEMAS
from trackweave.sources.reports import read_track_csv
from trackweave.sources.topics import MESSAGE_ID
from trackweave.sources.versioned import VersionedTable
from trackweave.streaming.alerts import nis_alerts
from trackweave.streaming.duplicates import drop_resends
from trackweave.streaming.monitoring import ERROR_WINDOW_KEY
from trackweave.streaming.reordering import track_reordered
from trackweave.streaming.runs import StreamRun, await_all
from trackweave.streaming.sessions import track_sessions
from trackweave.streaming.tracking import track_stream

READING_KEY = "track_id seq"


class StreamingJobRunner:
    """Writes input batches and restarts a streaming job from its checkpoint after each one."""

    def __init__(self, spark, folder: Path, table: str = "readings") -> None:
        self.spark, self.table = spark, table
        self.inbox, self.output, self.checkpoint = (
            str(folder / name) for name in ("in", "out", "cp")
        )
        Path(self.inbox).mkdir(parents=True)
        self.stream = spark.readStream.schema(TABLE_SCHEMAS[table]).parquet(self.inbox)

    def run(self, job, rows, until="caught_up") -> None:
        if rows:
            create_df(self.spark, rows, self.table).coalesce(1).write.parquet(
                self.inbox, mode="append"
            )
        await_all(job(StreamRun(self.checkpoint, until, state_partitions=2)))

    def appended(self, operator, rows, until="caught_up") -> list[dict]:
        """Run a micro-batch operator on ``rows`` and return its cumulative output."""

        def job(run):
            return [
                run.append_batches(
                    "rows", self.stream, operator, self.output, holds_back=True
                )
            ]

        self.run(job, rows, until)
        return collect_rows(self.spark.read.parquet(self.output))

    def tracked(self, use_state_store: bool, tracker: Tracker, rows) -> list[dict]:
        """Run the state store or micro-batch tracker and return all estimates so far."""
        if not use_state_store:
            return self.appended(lambda batch: batch.track(tracker).estimates, rows)
        estimates = track_stream(self.stream, 1000, tracker)
        self.run(lambda run: [run.append("rows", estimates, self.output)], rows)
        return collect_rows(self.spark.read.parquet(self.output))

    def state_rows(self, state_name: str | None) -> int:
        if state_name is None:
            return (
                self.spark.read.format("statestore")
                .load(f"{self.checkpoint}/rows")
                .count()
            )
        table = VersionedTable(
            self.spark, f"{self.checkpoint}/rows_memory/{state_name}", ["track_id"]
        )
        return table.read().count()

    def forget_last_commit(self, query_name: str) -> None:
        """Delete the latest commit to simulate a crash between writing and committing a batch."""
        commits_dir = Path(self.checkpoint, query_name, "commits")
        last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
        for path in (last_commit, commits_dir / f".{last_commit.name}.crc"):
            path.unlink(missing_ok=True)


def make_message(offset: int, line: str, second: int = 0) -> dict:
    metadata = dict(topic="yard", partition_id=0, msg_offset=offset, ts_type=1)
    return dict(
        metadata,
        msg_key=None,
        msg_value=line.encode(),
        broker_ts=micros_to_datetime(START_US + second * 10**6),
    )


@pytest.mark.parametrize("in_store", [True, False])
def test_deduplicates_across_batches_and_does_not_resume_diverged_tracks(
    spark, tmp_path, in_store
):
    healthy = simulate_readings(None, 12)
    diverging = simulate_readings(2, 12)
    diverging[3].update(sensor_type="L", z=[1e200, 0.0])
    diverging[4].update(sensor_type="R", z=[1.0, 0.0, 0.0])
    runner = StreamingJobRunner(spark, tmp_path)
    for batch in (
        healthy[:6] + diverging[:6],
        healthy[2:6],
        healthy[:3:-1] + diverging[6:],
    ):
        result = runner.tracked(in_store, Tracker(), batch)
    assert_rows_equal(
        [r for r in result if r["track_id"] is None],
        brute_force.run(healthy),
        READING_KEY,
    )
    assert sorted(row["seq"] for row in result if row["track_id"] == 2) == [0, 1, 2, 3]
    assert runner.state_rows(None if in_store else "filters") == 2
    batch_result = collect_rows(
        Tracker().estimates(create_df(spark, healthy + diverging))
    )
    assert_rows_equal(result, batch_result, READING_KEY, tolerance=0)


@pytest.mark.parametrize("in_store", [True, False])
def test_stream_without_keys_is_treated_as_single_track(spark, tmp_path, in_store):
    rows = simulate_readings(1, 8)
    runner = StreamingJobRunner(spark, tmp_path)
    for batch in (rows[:3], rows[3:5], rows[5:]):
        result = runner.tracked(in_store, Tracker([]), batch)
    assert_rows_equal(result, brute_force.run(rows), "seq")


def test_skewed_track_is_split_across_tasks_in_every_batch(
    spark, tmp_path, monkeypatch
):
    task_counts = []
    original_settle = LongTracks._settle

    def spy_settle(long_tracks, rows):
        task_counts.append(long_tracks.hot.n_tasks)
        return original_settle(long_tracks, rows)

    monkeypatch.setattr(LongTracks, "_settle", spy_settle)
    long_rows = simulate_readings(1, 2000, period_us=150_000)
    short_rows = simulate_readings(2, 9)
    runner = StreamingJobRunner(spark, tmp_path)
    tracker = Tracker(task_rows=900)
    job = partial(live.append_estimates, runner.stream, runner.output, tracker=tracker)
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(scratch_dir.glob("stored-*"))
    runner.run(job, short_rows[:5])
    runner.forget_last_commit("estimates")
    for batch in (long_rows[:1000] + short_rows[4:], long_rows[990:]):
        runner.run(job, batch)
    assert len(task_counts) == 2 and min(task_counts) > 1
    expected = brute_force.run(long_rows) + brute_force.run(short_rows)
    assert_rows_equal(
        collect_rows(spark.read.parquet(runner.output)), expected, READING_KEY, 1e-8
    )
    assert set(scratch_dir.glob("stored-*")) == paths_before


def test_report_and_quarantine_account_for_every_message(spark, tmp_path):
    # Synthetic lines; the fourth makes the filter diverge.
    lines = [
        "L\t1\t2\t3",
        "spoiled",
        "L\t1e200\t0\t4",
        "R\t1\t0\t0\t5",
        "L\t1\t2\t6",
        "L\t1\t2\t7",
    ]
    messages = [make_message(offset, line) for offset, line in enumerate(lines)]
    runner = StreamingJobRunner(spark, tmp_path, "sensor_messages")
    quarantine_path = str(tmp_path / "quarantine")
    job = partial(
        feed.fuse_topic, spark, runner.inbox, "yard", runner.output, quarantine_path
    )
    for batch in (messages[:5], messages[1:]):
        runner.run(job, batch)
        runner.forget_last_commit("report")
    report = read_track_csv(spark, runner.output, feed.TOPIC_REPORT_KEY_SCHEMA)
    assert sorted(row["msg_offset"] for row in collect_rows(report)) == [0, 2]
    quarantined_df = VersionedTable(spark, quarantine_path, MESSAGE_ID).read()
    assert sorted(quarantined_df.select("msg_offset", "reject_reason").collect()) == [
        (1, "unknown_sensor"),
        *((offset, "track_broke_down") for offset in (3, 4, 5)),
    ]


def test_consecutive_high_nis_steps_raise_one_alert_across_batches(spark, tmp_path):
    rows = [
        make_reading(1, seq, START_US, "L", [50 * (seq % 2), 0]) for seq in range(7)
    ]
    runner = StreamingJobRunner(spark, tmp_path)
    for batch in (rows[:3], rows[3:4], rows[3:]):
        alerts = runner.appended(nis_alerts, batch)
    assert [(alert["first_seq"], alert["seq"]) for alert in alerts] == [(1, 3)]


def test_checkpointed_state_takes_precedence_over_initial_state(spark, tmp_path):
    rows = simulate_readings(1, 9)
    initial_state = make_state(1, [40, -10, 2, 0, 0], seq=1)
    runner = StreamingJobRunner(spark, tmp_path)
    for batch, state_rows in [
        (rows[:5], [initial_state]),
        (rows[5:], [make_state(1, [0, 0, 0, 0, 0], seq=6)]),
    ]:
        states = create_df(spark, state_rows, "track_states")
        job = partial(
            live.resume_estimates, runner.stream, runner.output, states=states
        )
        runner.run(job, batch)
    result = collect_rows(spark.read.parquet(runner.output))
    assert_rows_equal(
        result, brute_force.resume_tracks([initial_state], rows)[1], READING_KEY
    )


def test_reordering_emits_only_finalized_estimates(spark, tmp_path):
    times_ms = [0, 400, 900, 400, 399, 1500, 1000]
    rows = [
        make_reading(
            1,
            seq,
            START_US + 1000 * ms,
            *(("R", [5, 0, 1]) if seq == 1 else ("L", [5, seq / 9])),
        )
        for seq, ms in enumerate(times_ms)
    ]
    runner = StreamingJobRunner(spark, tmp_path)
    assert [row["seq"] for row in runner.appended(track_reordered, rows[:3])] == [0]
    assert sorted(
        row["seq"] for row in runner.appended(track_reordered, rows[2:5])
    ) == [0, 4]
    assert len(runner.appended(track_reordered, rows[4:])) == 5
    result = runner.appended(track_reordered, [], until="end_of_input")
    assert_rows_equal(result, brute_force.run_reordered(rows), READING_KEY)
    with pytest.raises(ValueError, match="has ended"):
        runner.appended(track_reordered, [])


def test_idle_sessions_expire_by_stream_time_and_evict_state(spark, tmp_path):
    def make_received_reading(track_id, seq, offset_us):
        return make_reading(
            track_id,
            seq,
            START_US + offset_us,
            "L",
            [1, seq],
            received_us=START_US + offset_us,
        )

    def summarize_sessions(sessions):
        return sorted(
            (s["track_id"], s["first_seq"], s["last_seq"], s["n_readings"])
            for s in sessions
        )

    runner = StreamingJobRunner(spark, tmp_path)
    assert not runner.appended(
        track_sessions,
        [make_received_reading(1, 5, 0), make_received_reading(5000, 0, 0)],
    )
    batch = [
        make_received_reading(1, 5, 0),
        make_received_reading(1, 3, 2_000_000),
        make_received_reading(1, 4, 4_000_001),
        make_received_reading(2, 0, 60_000_000),
    ]
    assert summarize_sessions(runner.appended(track_sessions, batch)) == [
        (1, 5, 3, 2),
        (5000, 0, 0, 1),
    ]
    runner.forget_last_commit("rows")
    # Tracks 1 and 3 now lag track 4 by ten minutes, but none of their readings are dropped.
    batch = [
        make_received_reading(1, 6, 5_000_000),
        make_received_reading(3, 0, 0),
        make_received_reading(4, 0, 605_000_000),
    ]
    assert len(runner.appended(track_sessions, batch)) == 3
    closed_sessions = runner.appended(
        track_sessions, [make_received_reading(5, 0, 613_000_000)]
    )
    assert summarize_sessions(closed_sessions) == [
        (1, 4, 6, 2),
        (1, 5, 3, 2),
        *((k, 0, 0, 1) for k in (2, 3, 4, 5000)),
    ]
    assert runner.state_rows("sessions") == 1
    assert len(runner.appended(track_sessions, [], until="end_of_input")) == 7
    assert runner.state_rows("sessions") == 0


def test_each_resend_refreshes_deduplication_ttl_until_state_expires(spark, tmp_path):
    def make_received_reading(seq, offset_us, z=(0.0, 1.0)):
        return make_reading(1, seq, START_US, "L", z, received_us=START_US + offset_us)

    runner = StreamingJobRunner(spark, tmp_path)
    runner.appended(
        drop_resends,
        [
            make_received_reading(0, 0),
            make_received_reading(1, 10_000_000, (-0.0, 1.0)),
        ],
    )
    batch = [
        make_received_reading(2, 20_000_000),
        make_received_reading(3, 20_000_000, (0.0, 1.5)),
        make_received_reading(4, 30_000_001),
        make_received_reading(4, 30_000_001),
    ]
    later_reading = make_reading(
        9000, 0, START_US, "L", [1, 1], received_us=START_US + 60_000_000
    )
    deduplicated = runner.appended(drop_resends, [*batch, later_reading])
    assert sorted(row["seq"] for row in deduplicated if row["track_id"] == 1) == [
        0,
        3,
        4,
    ]
    assert runner.state_rows("recent") == 2

    latest_reading = make_reading(
        8000, 0, START_US, "L", [1, 1], received_us=START_US + 700_000_000
    )
    runner.appended(drop_resends, [latest_reading])
    assert runner.state_rows("recent") == 1
    lagging_rows = [dict(make_received_reading(seq, 0), track_id=2) for seq in (0, 1)]
    assert [
        r["seq"]
        for r in runner.appended(drop_resends, lagging_rows)
        if r["track_id"] == 2
    ] == [0]


def test_replayed_batch_is_not_counted_twice(spark, tmp_path):
    rows = simulate_readings(1, 20)
    runner = StreamingJobRunner(spark, tmp_path)
    tracks = create_df(spark, [], "tracks")
    for batch in (rows[:8], rows[8:], []):
        runner.run(
            partial(live.keep_error_windows, runner.stream, tracks, runner.output),
            batch,
        )
        runner.forget_last_commit("windows")
    windows = collect_rows(
        VersionedTable(spark, runner.output, ERROR_WINDOW_KEY).read()
    )
    assert [window["n_scored"] for window in windows] == [20, 20]


def test_new_checkpoint_can_write_to_existing_table(spark, tmp_path):
    table_path = str(tmp_path / "pairs")
    for track_id in (1, 2):
        runner = StreamingJobRunner(spark, tmp_path / str(track_id))
        job = partial(live.keep_sensor_pairs, runner.stream, runner.stream, table_path)
        runner.run(job, simulate_readings(track_id, 3))
    assert VersionedTable(spark, table_path, live.SENSOR_PAIR_KEY).read().count() == 6


def test_later_reading_can_retract_proximity_alert(spark, tmp_path):
    runner = StreamingJobRunner(spark, tmp_path)
    tracks = create_df(spark, [(1, 9, None), (2, 9, None)], "tracks")

    def run_and_count_alerts(batch):
        runner.run(
            partial(live.keep_proximity_alerts, runner.stream, tracks, runner.output),
            batch,
        )
        return (
            VersionedTable(spark, runner.output, live.STATION_TICK_KEY).read().count()
        )

    assert (
        run_and_count_alerts(
            [make_reading(key, 0, START_US, "L", [key, 0]) for key in (1, 2)]
        )
        == 1
    )
    runner.forget_last_commit("alerts")
    assert run_and_count_alerts([make_reading(2, 1, START_US, "L", [9, 0])]) == 0


def test_proximity_alerts_look_up_only_prior_positions_once(
    spark, tmp_path, monkeypatch
):
    runner = StreamingJobRunner(spark, tmp_path)
    tracks = create_df(spark, [(key, 9, None) for key in range(5)], "tracks")
    original_lookup = VersionedTable.lookup
    original_close_pairs = live.close_pairs
    matched_ids = []
    plans = []

    def spy_lookup(table, keys_df):
        matched_df = original_lookup(table, keys_df)
        if table.path.endswith("positions"):
            matched_ids.extend(row.track_id for row in matched_df.collect())
        return matched_df

    def spy_close_pairs(positions, limit_m):
        plans.append(positions._jdf.queryExecution().executedPlan().toString())
        return original_close_pairs(positions, limit_m)

    monkeypatch.setattr(VersionedTable, "lookup", spy_lookup)
    monkeypatch.setattr(live, "close_pairs", spy_close_pairs)
    job = partial(live.keep_proximity_alerts, runner.stream, tracks, runner.output)
    for keys in ([0, 1], [2, 3, 4]):
        runner.run(
            job, [make_reading(key, 0, START_US, "L", [key + 1, 0]) for key in keys]
        )
    assert sorted(matched_ids) == [0, 1]
    assert len(plans) == 2 and not any("Exchange" in plan for plan in plans)


def test_proximity_alerts_pair_latest_positions_with_nulls_and_duplicates(
    spark, tmp_path
):
    runner = StreamingJobRunner(spark, tmp_path)
    track_stations = [(1, 9), (2, 9), (3, 9), (4, 9), (4, 9), (5, None), (None, 9)]
    tracks = create_df(spark, [(*entry, None) for entry in track_stations], "tracks")

    def run_and_collect_alerts(*positions):
        batch = [
            make_reading(key, seq, ts_us, "L", [x, 0])
            for key, seq, ts_us, x in positions
        ]
        runner.run(
            partial(live.keep_proximity_alerts, runner.stream, tracks, runner.output),
            batch,
        )
        alerts = VersionedTable(spark, runner.output, live.STATION_TICK_KEY).read()
        return sorted((row.track_a, row.track_b) for row in alerts.collect())

    assert run_and_collect_alerts((1, 0, None, 1)) == []
    colocated = [(key, 1, START_US, 1) for key in (1, 1, 2, 3, 5, 6, None)]
    assert run_and_collect_alerts(*colocated) == [(1, 2), (1, 3), (2, 3)]
    assert run_and_collect_alerts((2, 2, START_US, 9)) == [(1, 3)]
    runner.forget_last_commit("alerts")
    assert run_and_collect_alerts((4, 0, START_US, 2)) == [
        (1, 3),
        (1, 4),
        (1, 4),
        (3, 4),
        (3, 4),
    ]


def test_landing_deduplicates_late_messages_and_quarantines_raw_bytes(spark, tmp_path):
    runner = StreamingJobRunner(spark, tmp_path, "sensor_messages")
    quarantine_path = str(tmp_path / "quarantine")
    first_batch = [make_message(0, "L\t1\t2\t3"), make_message(1, "spoiled")]
    for batch in (
        first_batch,
        [make_message(70_000, "L\t1\t2\t4", second=86_400), *first_batch],
    ):
        runner.run(
            partial(
                feed.land_topic,
                spark,
                runner.inbox,
                "yard",
                runner.output,
                quarantine_path,
            ),
            batch,
        )
    assert sorted(
        row["ts_us"] for row in collect_rows(spark.read.parquet(runner.output))
    ) == [3, 4]
    [rejected_row] = collect_rows(spark.read.parquet(quarantine_path))
    assert (rejected_row["msg_value"], rejected_row["reject_reason"]) == (
        b"spoiled",
        "unknown_sensor",
    )


def test_last_health_window_is_flushed_at_end_of_input(spark, tmp_path):
    runner = StreamingJobRunner(spark, tmp_path, "sensor_messages")

    def run_and_collect_counts(batch, until):
        runner.run(
            partial(feed.watch_health, spark, runner.inbox, "yard", runner.output),
            batch,
            until,
        )
        windows = collect_rows(
            spark.read.parquet(runner.output).orderBy("window_start")
        )
        return [(window["n_lidar"], window["n_rejected"]) for window in windows]

    messages = [make_message(0, "L\t1\t2\t3"), make_message(1, "", second=200)]
    assert run_and_collect_counts(messages, "caught_up") == [(1, 0)]
    lagging_messages = [
        dict(make_message(offset, "", second=-400), partition_id=1)
        for offset in range(3)
    ]
    assert run_and_collect_counts(lagging_messages[:2], "caught_up") == [(1, 0)]
    assert run_and_collect_counts([*lagging_messages, *messages], "end_of_input") == [
        (0, 3),
        (1, 0),
        (0, 1),
    ]
