"""Tests for versioned tables, logs, topics and scratch storage. All lines and keys are synthetic."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tests.support import START_US, create_df, micros_to_datetime, collect_rows
from trackweave.schemas import REPORT_COLUMNS
from trackweave.session import temporary_settings
from trackweave.sources import logs, reports, scratch, topics
from trackweave.sources.versioned import Clustering, VersionedTable
from trackweave.streaming.runs import StreamRun, await_all

PAIRS_SCHEMA = "k STRING, v INT"
LINES_SCHEMA = "log_id BIGINT, seq BIGINT, line STRING"


def collect_sorted(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


def test_upsert_replaces_all_rows_for_key_and_survives_compaction(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["k"], compact_every=3)
    table.replace(
        create_df(
            spark, [("a", 1), ("a", 2), ("b", 3), ("c", 4), (None, 5)], PAIRS_SCHEMA
        )
    )
    table.upsert(create_df(spark, [("a", 6), (None, 7)], PAIRS_SCHEMA), "first / load")
    table.upsert(
        create_df(spark, [("d", 8)], PAIRS_SCHEMA),
        clear=create_df(spark, [("b", 0), ("d", 0)], PAIRS_SCHEMA),
    )
    assert collect_sorted(table.read()) == [("a", 6), ("c", 4), ("d", 8), (None, 7)]
    assert not table.obsolete_folders()

    table.upsert(create_df(spark, [("b", 9)], PAIRS_SCHEMA))
    reopened = VersionedTable(spark, str(tmp_path), ["k"])
    reopened.upsert(create_df(spark, [("a", 0)], PAIRS_SCHEMA), "first / load")
    assert collect_sorted(reopened.read()) == [
        ("a", 6),
        ("b", 9),
        ("c", 4),
        ("d", 8),
        (None, 7),
    ]
    assert len(reopened.obsolete_folders()) == 4


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    VersionedTable(spark, str(tmp_path)).append(spark.range(3))
    failing_df = spark.range(0, 100, 1, 4).selectExpr(
        "if(id = 99, raise_error('lost'), id) AS id"
    )
    with pytest.raises(Exception, match="lost"):
        VersionedTable(spark, str(tmp_path)).replace(failing_df, "second")
    table = VersionedTable(spark, str(tmp_path))
    assert collect_sorted(table.read()) == [(0,), (1,), (2,)]
    table.replace(spark.range(1), "second")
    assert collect_sorted(table.read()) == [(0,)]


def test_compaction_is_tiered_and_lookup_filters_by_key_range(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["id"], 2, Clustering("id", span=100))
    for batch in range(7):
        ids = spark.range(1000 * batch, 1000 * batch + 1001, numPartitions=1)
        table.upsert(ids.selectExpr("id", f"{batch} AS batch"))
    rows_written = [
        pq.read_table(folder).num_rows for folder in tmp_path.glob("[0-9a-f]*")
    ]
    assert sorted(rows_written) == [1001] * 7 + [3001] * 2
    assert table.read().count() == 7001

    matched_df = table.lookup(create_df(spark, [(5,), (6000,), (-1,)], "id BIGINT"))
    assert collect_sorted(matched_df) == [(5, 0), (6000, 6)]
    plan = matched_df._jdf.queryExecution().optimizedPlan().toString()
    assert ">= 6000" in plan and "<= 5)" in plan


def test_per_batch_io_stays_bounded_as_table_grows(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), ["id"], clustering=Clustering("id", span=100)
    )
    batches = [
        spark.range(1000 * i, 1000 * i + 1001, numPartitions=1) for i in range(40)
    ]
    rows_read = []
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        table.upsert(batches[0])
        for ids in batches[1:]:
            matched_df = table.lookup(ids)
            assert len(matched_df.collect()) == 1
            scan = (
                matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
            )
            rows_read.append(scan.metrics().apply("numOutputRows").value())
            table.upsert(ids)
    assert 0 < min(rows_read) and max(rows_read) <= 3 * 1001
    rows_written = [
        pq.read_table(folder).num_rows for folder in tmp_path.glob("[0-9a-f]*")
    ]
    assert sorted(rows_written) == [1001] * 40 + [17_001] * 2


def test_large_logs_are_split_across_partitions_and_numbered_without_gaps(
    spark, tmp_path
):
    line_endings = ["\n", "\r\n", "\r", "\n\n"]
    folder = str(tmp_path / "süd logs")
    log_texts = {
        1: "".join(f"süd {i}{line_endings[i % 4]}" for i in range(3000)),
        2: "\ufeff" + "x\n" * 999 + "y",
        3: "\ufeffz",
        4: "",
    }
    files_df = create_df(
        spark, list(log_texts.items()), "log_id BIGINT, log_text STRING"
    )
    logs.write_log_files(files_df, folder)
    expected = [
        (key, *line)
        for key, text in log_texts.items()
        for line in enumerate(text.splitlines())
    ]
    batch_results = []

    def record_batch(batch):
        partition_ids = (
            batch.rows.filter("log_id = 1")
            .selectExpr("spark_partition_id()")
            .distinct()
        )
        batch_results.append(
            (partition_ids.count() > 1, sorted(logs.number_lines(batch.rows).collect()))
        )

    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "1001"}):
        lines = logs.read_sensor_log(spark, folder, whole_file_bytes=100).collect()
        stream = logs.stream_sensor_log(spark, folder, whole_file_bytes=100)
        await_all(
            [
                StreamRun(f"{tmp_path}/cp", "caught_up").each_batch(
                    "lines", stream, record_batch
                )
            ]
        )
    assert sorted(lines) == expected
    assert batch_results == [(True, expected)]
    assert collect_sorted(logs.find_empty_logs(spark, folder)) == [(4,)]


def test_invalid_log_file_name_raises(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("hello")
    with pytest.raises(Exception, match="not named after a log id: notes.txt"):
        logs.read_sensor_log(spark, str(tmp_path)).collect()


def test_publish_continues_from_last_partition_offset(spark, tmp_path):
    topic = topics.FolderTopic(str(tmp_path), partitions=1)
    topic.publish(create_df(spark, [(7, 1, "b"), (7, 0, "a")], LINES_SCHEMA))
    topic.publish(create_df(spark, [(2**40, 0, "d"), (3, 0, "c")], LINES_SCHEMA))
    messages = topic.read(spark).selectExpr("msg_offset", "string(msg_value)")
    assert collect_sorted(messages) == list(enumerate("abcd"))


def test_kafka_options_set_starting_offsets_and_tolerate_data_loss():
    options = topics.open_topic("kafka://one:9092,two:9092", "yard").read_options(
        "latest"
    )
    assert options["kafka.bootstrap.servers"] == "one:9092,two:9092"
    assert (options["subscribe"], options["startingOffsets"]) == ("yard", "latest")
    assert options["failOnDataLoss"] == "false"


def test_kafka_round_trip_preserves_line_order_and_text(spark):
    lines = create_df(
        spark, [(7, seq, f"süd {seq}") for seq in (2, 0, 1)], LINES_SCHEMA
    )
    sent = topics.to_kafka(lines).collect()
    records = create_df(
        spark,
        [
            (*message, "yard", 0, offset, micros_to_datetime(START_US), 1)
            for offset, message in enumerate(sent)
        ],
        "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
        "timestamp TIMESTAMP, timestampType INT",
    )
    messages = topics.from_kafka(records)
    assert messages.dtypes == create_df(spark, [], "sensor_messages").dtypes
    received = [
        (m["msg_key"], m["msg_offset"], m["msg_value"].decode())
        for m in collect_rows(messages)
    ]
    assert received == [(b"7", seq, f"süd {seq}") for seq in range(3)]


def test_report_without_keys_has_nine_columns_and_no_header(spark, tmp_path):
    row = (0.1 + 0.2, -1e-300, 2.0, 3.0, 4.0, 5.0, 6.0, None, 8.0)
    report = create_df(
        spark, [row], ", ".join(f"{name} DOUBLE" for name in REPORT_COLUMNS)
    )
    reports.write_track_csv(report, f"{tmp_path}/csv")
    text = "".join(part.read_text() for part in Path(f"{tmp_path}/csv").glob("*.csv"))
    assert text == "0.30000000000000004,-1.0E-300,2.0,3.0,4.0,5.0,6.0,,8.0\n"
    assert collect_sorted(
        reports.read_track_csv(spark, f"{tmp_path}/csv", identity="")
    ) == [row]


def test_work_folder_is_created_under_checkpoint_dir(spark):
    assert scratch.create_work_folder(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))
