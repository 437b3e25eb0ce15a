"""Job and CLI tests on synthetic logs and readings: idempotency, failure recovery, quarantine."""

from __future__ import annotations

import csv
from pathlib import Path

import pytest

from tests import brute_force
from tests.brute_force import STATE_COLUMNS
from tests.support import (
    START_US,
    assert_rows_equal,
    simulate_readings,
    create_df,
    make_reading,
    collect_rows,
    make_state,
)
from trackweave.cli import main
from trackweave.jobs import archive, upkeep
from trackweave.operators.states import flatten_state
from trackweave.schemas import TRACK_KEY, TRUTH_COLUMNS
from trackweave.sources.topics import MESSAGE_ID
from trackweave.sources.versioned import VersionedTable


@pytest.fixture
def command(spark, tmp_path):
    """Return a CLI runner that expands ``@`` to the test's temporary directory."""
    return lambda command_line: main(
        command_line.replace("@", f"{tmp_path}/").split(), spark
    )


@pytest.fixture
def table(spark, tmp_path):
    return lambda name: VersionedTable(spark, str(tmp_path / name), TRACK_KEY).read()


def write_log(path: Path, rows: list[dict]) -> None:
    fields = (
        [r["sensor_type"], *r["z"], r["ts_us"], *(r[name] for name in TRUTH_COLUMNS)]
        for r in rows
    )
    path.parent.mkdir(exist_ok=True)
    path.write_text(
        "# made up\n" + "".join("\t".join(map(str, line)) + "\n" for line in fields)
    )


def test_fuse_topic_writes_nine_column_report_for_published_log(
    command, spark, tmp_path
):
    rows = simulate_readings(1, 30)
    write_log(tmp_path / "logs/1.log", rows)
    command("publish-logs @logs @topic")
    command(
        "fuse-topic @topic @out @checkpoint --until caught_up --nine-columns --set std_a=0.9"
    )

    lines = [
        line
        for part in (tmp_path / "out").glob("*.csv")
        for line in part.read_text().splitlines()
    ]
    estimates = brute_force.run(rows, brute_force.DEFAULT_SETTINGS | dict(std_a=0.9))
    for csv_row, row in zip(csv.reader(lines), estimates, strict=True):
        expected = [
            *row["x"],
            *brute_force.measured_position(row),
            row["px_gt"],
            row["py_gt"],
        ]
        assert [float(value) for value in csv_row] == pytest.approx(expected, abs=1e-9)
    [rejected_row] = collect_rows(
        VersionedTable(spark, f"{tmp_path}/out-quarantine", MESSAGE_ID).read()
    )
    assert (rejected_row["msg_offset"], rejected_row["reject_reason"]) == (
        0,
        "unknown_sensor",
    )


def test_fuse_logs_rerun_overwrites_report(command, table, tmp_path):
    for count in (9, 5):
        write_log(tmp_path / "logs/1.log", simulate_readings(1, count))
        command("fuse-logs @logs @out")
    assert sorted(row["seq"] for row in collect_rows(table("out/report"))) == [
        1,
        2,
        3,
        4,
        5,
    ]
    assert table("out/quarantine").collect() == [(1, 0, "# made up", "unknown_sensor")]


def test_strict_cleaning_raises_with_invalid_reading_key(spark, tmp_path):
    readings_df = create_df(
        spark, [*simulate_readings(1, 3), make_reading(4, 17, START_US, "R", [1, 2])]
    )
    with pytest.raises(
        Exception, match='bad_dimension in reading {"track_id":4,"seq":17}'
    ):
        archive.clean_readings(
            readings_df, f"{tmp_path}/valid", f"{tmp_path}/bad", strict=True
        )


def test_interrupted_or_repeated_load_creates_no_duplicates(
    spark, table, tmp_path, monkeypatch
):
    def load_batch(rows, batch_id):
        upkeep.load_readings(
            create_df(spark, rows),
            batch_id,
            f"{tmp_path}/states",
            f"{tmp_path}/history",
        )

    def raise_connection_error(*_):
        raise ConnectionError

    rows = simulate_readings(1, 12)
    load_batch(rows[:5], "monday")
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(VersionedTable, "upsert", raise_connection_error)
        load_batch(rows[3:], "tuesday")
    for batch_id in ("tuesday", "tuesday", "tuesday again"):
        load_batch(rows[3:], batch_id)
    assert_rows_equal(
        collect_rows(table("history")), brute_force.run(rows), "track_id seq"
    )
    assert [row["n_readings"] for row in collect_rows(table("states"))] == [12]


def test_merge_scans_updates_states_idempotently(spark, table, tmp_path):
    initial_states = [
        make_state(1, [40, -10, 2, 0, 0]),
        make_state(2, [0] * 5, variances=[0] * 5),
    ]
    scans = [
        *simulate_readings(1, 4),
        *simulate_readings(3, 2),
        make_reading(3, 9, None, "L", [1, 1]),
    ]
    upkeep.import_states(
        create_df(spark, initial_states, "track_states"), f"{tmp_path}/states"
    )
    expected = [
        rows[-1] for rows in brute_force.resume_tracks(initial_states, scans).values()
    ]
    for batch_id, outcomes in [
        ("a", {"updated", "inserted"}),
        ("a", {"kept"}),
        ("b", {"kept"}),
    ]:
        merged_df = upkeep.merge_scans(
            create_df(spark, scans), batch_id, f"{tmp_path}/states", f"{tmp_path}/bad"
        )
        result = collect_rows(flatten_state(merged_df))
        assert {row["outcome"] for row in result} == outcomes
        assert_rows_equal(result, expected, "track_id", columns=["seq", *STATE_COLUMNS])
    assert [r["reject_reason"] for r in collect_rows(table("bad/states"))] == [
        "not_positive_definite"
    ]
    assert [row["reject_reason"] for row in collect_rows(table("bad/scans"))] == [
        "bad_timestamp"
    ] * 2


def test_backfill_is_idempotent(command, spark, table, tmp_path):
    rows = simulate_readings(1, 9) + simulate_readings(2, 9)
    create_df(spark, rows[:4] + rows[5:]).write.parquet(f"{tmp_path}/punctual")
    create_df(spark, rows[4:5]).write.parquet(f"{tmp_path}/delayed")
    command("store-estimates @punctual @estimates")
    expected = [
        dict(r, rewritten=r["track_id"] == 1)
        for r in brute_force.flat(brute_force.run_all_tracks(rows))
    ]
    for _ in range(2):
        command("backfill @delayed @punctual @estimates")
        assert_rows_equal(collect_rows(table("estimates")), expected, "track_id seq")


def test_cli_runs_predefined_query(command, spark, data_root, tmp_path):
    command(f"query time_delta {data_root}/sf0.001 @out")
    assert spark.read.parquet(f"{tmp_path}/out").columns == [
        "track_id",
        "seq",
        "prev_seq",
        "dt",
    ]


def test_cli_rejects_invalid_setting(command):
    with pytest.raises(SystemExit, match="std_a must be positive"):
        command("fuse-logs @logs @out --set std_a=0")
