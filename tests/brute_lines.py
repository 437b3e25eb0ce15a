"""Naive reference parser for the sensor line format, used to verify the library's results."""

from __future__ import annotations

import math

from tests import brute_force

GROUND_TRUTH_COLUMNS = ("px_gt", "py_gt", "vx_gt", "vy_gt")


def text(payload: bytes | None) -> str | None:
    return None if payload is None else payload.decode(errors="replace")


def _number(field: str) -> float | None:
    field = field.strip(" \t\n\r\v\f")
    try:
        value = float(field) if set(field) <= set("0123456789+-.eE") else math.nan
    except ValueError:
        return None
    return value if math.isfinite(value) else None


def _parse_timestamp(field: str) -> int | None:
    try:
        value = int(field if set(field) <= set("0123456789+-") else "")
    except ValueError:
        return None
    return value if -(2**63) <= value < 2**63 else None


def parse_line(line: str | None) -> dict:
    null_record = dict.fromkeys(("sensor_type", "ts_us", "z", *GROUND_TRUTH_COLUMNS))
    if not line or line[0] not in "LR":
        return null_record | dict(reject_reason="unknown_sensor")
    z_size = 2 if line[0] == "L" else 3
    fields = line.split("\t")[1:] + [""] * 8
    z = [_number(field) for field in fields[:z_size]]
    ts_us = _parse_timestamp(fields[z_size])
    if ts_us is None or None in z:
        return null_record | dict(
            reject_reason="bad_timestamp" if ts_us is None else "bad_number"
        )
    ground_truth = dict(zip(GROUND_TRUTH_COLUMNS, map(_number, fields[z_size + 1 :])))
    return dict(
        reject_reason=None, sensor_type=line[0], ts_us=ts_us, z=z, **ground_truth
    )


def deduplicate_messages(messages: list[dict]) -> list[dict]:
    deduplicated = {
        (m["topic"], m["partition_id"], m["msg_offset"]): m for m in messages
    }
    return [
        m | dict(track_key=text(m["msg_key"]), line=text(m["msg_value"]))
        for _, m in sorted(deduplicated.items())
    ]


def parse_messages(messages: list[dict]) -> list[dict]:
    return [
        m | parse_line(m["line"])
        for m in deduplicate_messages(messages)
        if m["topic"] == "sensor-data"
    ]


def split_log_lines(logs: list[dict]) -> list[dict]:
    return [
        dict(log_id=log["log_id"], seq=seq, line=line.decode())
        for log in logs
        for seq, line in enumerate((log["log_text"] or "").encode().splitlines())
    ]


def filter_accepted(parsed_rows: list[dict]) -> list[dict]:
    return [row for row in parsed_rows if row["reject_reason"] is None]


def topic_track_key(message: dict) -> tuple:
    return message["partition_id"], message["msg_key"]


def fuse_tracks(parsed_rows: list[dict], track_key) -> dict:
    """Return each track's accepted lines with their estimates and measured positions."""
    return {
        key: [
            row | dict(zip(("p1", "p2"), brute_force.measured_position(row)))
            for row in brute_force.run(rows)
        ]
        for key, rows in brute_force.group_rows(
            filter_accepted(parsed_rows), track_key
        ).items()
    }
