from __future__ import annotations

from datetime import UTC, datetime

import pytest

from tests import brute_force, brute_lines
from tests.support import assert_rows_equal, micros_to_datetime, datetime_to_micros
from trackweave.plans import ingest

MESSAGE_KEY = "partition_id msg_offset"


@pytest.fixture(scope="module")
def parsed(tables):
    min_ts_us, max_ts_us = (
        datetime_to_micros(bound.replace(tzinfo=UTC))
        for bound in (datetime.min, datetime.max)
    )
    rows = brute_lines.parse_messages(tables["sensor_messages"])
    for row in rows:
        in_range = row["ts_us"] is not None and min_ts_us <= row["ts_us"] <= max_ts_us
        row["event_time"] = micros_to_datetime(row["ts_us"]) if in_range else None
        row.update(zip(("z0", "z1", "z2"), (row["z"] or []) + [None] * 3))
    return rows


@pytest.mark.parametrize("query", [ingest.decode_payload, ingest.sensor_tag])
def test_messages_are_decoded_and_tagged(query, result_of, tables):
    expected = brute_lines.deduplicate_messages(tables["sensor_messages"])
    for row in expected:
        payload = row["msg_value"]
        row["sensor_type"] = row["line"][0] if payload else None
        row["device"] = (
            str(int.from_bytes(payload[:1], signed=True)) if payload else None
        )
    assert_rows_equal(result_of(query), expected, f"topic {MESSAGE_KEY}")


def test_every_message_is_parsed_or_has_reject_reason(result_of, parsed):
    assert_rows_equal(
        result_of(ingest.parse_readings), parsed, MESSAGE_KEY, tolerance=0
    )


@pytest.mark.parametrize("query", [ingest.event_time, ingest.ground_truth])
def test_extracts_event_time_and_ground_truth_from_accepted_messages(
    query, result_of, parsed
):
    assert_rows_equal(
        result_of(query), brute_lines.filter_accepted(parsed), MESSAGE_KEY, tolerance=0
    )


@pytest.mark.parametrize(
    ("query", "sensor", "fields"),
    [
        (ingest.lidar_readings, "L", ["px", "py", "ts_us"]),
        (ingest.radar_readings, "R", ["rho", "theta", "rho_dot", "ts_us"]),
    ],
)
def test_struct_fields_are_null_for_other_sensor_type(
    query, sensor, fields, result_of, parsed
):
    expected = [
        (
            row | dict(zip(fields, [*row["z"], row["ts_us"]]))
            if row["sensor_type"] == sensor
            else row | dict.fromkeys(fields)
        )
        for row in brute_lines.filter_accepted(parsed)
    ]
    assert_rows_equal(result_of(query), expected, MESSAGE_KEY, tolerance=0)


def test_read_sensor_log_preserves_line_text_and_order(result_of, tables):
    expected = brute_lines.split_log_lines(tables["sensor_logs"])
    assert_rows_equal(result_of(ingest.read_sensor_log), expected, "log_id seq")


def test_publish_sensor_log_preserves_order_with_contiguous_offsets(result_of, tables):
    messages = result_of(ingest.publish_sensor_log)
    expected = [
        line | dict(track_key=str(line["log_id"]), topic="sensor-data")
        for line in brute_lines.split_log_lines(tables["sensor_logs"])
    ]
    assert_rows_equal(messages, expected, "track_key seq", columns=["line", "topic"])
    messages.sort(key=lambda message: message["msg_offset"])
    for rows in brute_force.group_rows(messages, "partition_id").values():
        assert [row["msg_offset"] for row in rows] == list(range(len(rows)))
    for rows in brute_force.group_rows(messages, "track_key").values():
        assert [row["seq"] for row in rows] == list(range(len(rows)))
        assert len({row["partition_id"] for row in rows}) == 1
