"""Append edge-case rows to the source tables. All added rows and malformed text are synthetic."""

from __future__ import annotations

import math
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import (
    START_US,
    simulate_readings,
    micros_to_datetime,
    make_reading,
    make_state,
)
from trackweave.schemas import TABLE_SCHEMAS

MAX_INT64_ID = 2**63 - 1
NAN, INF = math.nan, math.inf

EDGE_CASE_LINES = [
    b"L\t1\t2\t1741824000000000",
    b"Lidar\t 1.1 \t+.21e1\t+1741824000100000\t1.\tNaN\t1e999\t-0\textra",
    b"R\t2.5\t1.1\t-0.5\x0b\t1741824000200000\t1\t2\t3\t4",
    b"L\t1.2\t2.2\t1741824000150000\t\t0x1p3\t1d\t1f",
    b"L\t1\t2\t1741824000300000\n",
    b"L\t1\t2\t 1741824000300000",
    b"L\t1\t2\t1741824000300000.0",
    b"L\t1\t2\t9223372036854775808",
    b"L\t1d\t2\t1741824000300000",
    b"L\t1\x01\t2\t1741824000300000",
    b"L\t.\t2\t1741824000300000",
    b"L\t1e\t2\t1741824000300000",
    "L\t١\t2\t1741824000300000".encode(),
    "L\t 1\t2\t1741824000300000".encode(),
    b"R\t1\t2\t1741824000300000",
    b"R\t1\t2\tInfinity\t1741824000300000",
    "\U0001f6f0\t1\t2\t3".encode(),
    b"\xe2\x82L\t1\t2\t3",
    b"\x80",
    b"\0",
    b"",
    None,
]

EDGE_CASE_KEYS = [
    b"",
    None,
    b' a,"b"\\ ',
    b"two\r\nlines\n",
    b"#7",
    b"\xff1",
    b"\xfe1",
    "süd".encode(),
]


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> None:
    edge_case_rows = {
        "readings": _edge_case_readings(),
        "sensor_messages": _messages(),
        "sensor_logs": _edge_case_logs(),
        "track_states": _edge_case_states(),
        "scans": _edge_case_scans(),
        "detections": _edge_case_detections(),
        "detection_truth": [
            dict(detection_id=-i, object_id=-(i % 3) or None) for i in range(1, 11)
        ],
        "tracks": [
            dict(track_id=track_id, station_id=777)
            for track_id in [*range(-30, 0), MAX_INT64_ID]
        ],
        "stations": [dict(station_id=777, config_id=-1)],
        "filter_configs": [
            dict(config_id=-1, std_a=NAN, std_radr=INF, std_laspx=0.2, init_var=0.5)
        ],
    }
    for name in TABLE_SCHEMAS:
        source_table = pq.read_table(source_dir / f"{name}.parquet")
        edge_case_table = pa.Table.from_pylist(
            edge_case_rows[name], source_table.schema
        )
        combined_table = pa.concat_tables([source_table, edge_case_table])
        pq.write_table(
            combined_table, target_dir / f"{name}.parquet", row_group_size=500
        )


def _edge_case_readings() -> list[dict]:
    # Sequence numbers that are negative, sparse, or too large to represent exactly as a double.
    rows = simulate_readings(-1, 60, seqs=range(-30 * 50_000, 30 * 50_000, 50_000))
    rows += simulate_readings(
        MAX_INT64_ID, 40, x=(40.5, -10, 2, 0, -0.5), seqs=range(2**62, 2**62 + 40)
    )
    # Timestamps on both sides of the Unix epoch, and a slow track that spans many time buckets.
    rows += simulate_readings(-2, 50, start_us=-2_300_000) + simulate_readings(
        -3, 50, (41, -10, 2, 0, 0.4), -2_400_000
    )
    rows += simulate_readings(-4, 150, x=(30, 0, 1.5, 1, 0.3), period_us=700_000)
    # An object behind the sensor, and one that is lost and reacquired several times.
    rows += simulate_readings(-5, 40, x=(-20, 3, 2, -math.pi / 2, 0))
    for i in range(6):
        rows += simulate_readings(
            -10 - i, 20, (20 + 5 * i, 30, 2, 0, 0), START_US + 2_500_000 * i
        )
    # A track of duplicate rows, one with a single timestamp, and one with no valid readings.
    rows += [make_reading(-6, 5, START_US, "R", [0, 0, 0], (0.0,) * 4)] * 40
    rows += [
        make_reading(-7, i, START_US, "L", [3, 4 + i // 2], (3.0, NAN, INF, 0.0))
        for i in range(5)
    ]
    malformed = [
        ("l", [1, 2]),
        (None, None),
        ("L", []),
        ("R", [1, 2]),
        ("R", [1, None, 2]),
    ]
    return rows + [
        make_reading(-8, i, START_US, *values) for i, values in enumerate(malformed)
    ]


def _messages() -> list[dict]:
    key_value_pairs = [(b"odd", line) for line in EDGE_CASE_LINES] + [
        (k, line) for line in EDGE_CASE_LINES[:3] for k in EDGE_CASE_KEYS
    ]
    rows = [
        dict(
            msg_key=key,
            msg_value=value,
            topic="sensor-data",
            partition_id=2**60 + 1,
            msg_offset=2**61 + i + 40_000 * (i // 5),
            broker_ts=micros_to_datetime(1_741_823_999_000_000 + 35_000 * i),
            ts_type=1,
        )
        for i, (key, value) in enumerate(key_value_pairs)
    ]
    extreme_timestamp_lines = [
        b"L\t1\t2\t253402300800000000",
        b"L\t1\t2\t-62135596800000000",
    ]
    rows += [
        rows[0]
        | dict(partition_id=-1, msg_offset=-i, msg_key=b"%d" % i, msg_value=value)
        for i, value in enumerate(extreme_timestamp_lines)
    ]
    return rows + rows[:6] + [rows[0] | dict(topic="Sensor-Data")]


def _edge_case_logs() -> list[dict]:
    first, second, third = (line.decode() for line in EDGE_CASE_LINES[:3])
    texts = [
        "\n",
        "\r\n\r\n",
        "\n\r",
        " ",
        f"{first}\r{second}\r\n\n{third}",
        f"{first}\n{first}\n \u0085 süd \0\n\n",
    ]
    uploaded_at = micros_to_datetime(START_US)
    return [
        dict(log_id=-i, uploaded_at=uploaded_at, log_text=text)
        for i, text in enumerate(texts)
    ]


def _edge_case_states() -> list[dict]:
    singular_cov = [0.1 * i * j + 0.3 for i in range(5) for j in range(5)]
    asymmetric_cov_state = make_state(-24, [1, 1, 1, 0, 0])
    asymmetric_cov_state["cov"][1] = 1e-8
    return [
        make_state(MAX_INT64_ID, [0, 0, 0, 0, 0], seq=2**62),
        make_state(-20, [-15, 0.01, 1, -1.5, 0.001], (0.1,) * 5),
        make_state(-21, [-300, 1, 200, 0, 0], (0.01,) * 5, START_US + 500_000),
        make_state(-22, [60, 60, -3, 9, -2], (900, 900, 4, 1, 1), START_US - 500_001),
        make_state(-23, [1, 1, 1, 0, 0]) | dict(cov=singular_cov),
        asymmetric_cov_state,
        make_state(-25, [1, 1, 1, 0, 0]) | dict(x=[1.0, None, 1.0, 0.0, 0.0]),
        make_state(-26, [2, 0, 0, 0, 0]),
    ]


def _edge_case_scans() -> list[dict]:
    rows = simulate_readings(
        MAX_INT64_ID, 6, x=(1, 1, 1, 0, 0), seqs=range(2**62 - 1, 2**62 + 5)
    )
    return (
        rows
        + simulate_readings(-23, 4)
        + simulate_readings(-26, 1)
        + simulate_readings(-27, 5, seqs=range(-9, 0))
    )


def _edge_case_detections() -> list[dict]:
    measurements = [
        (0, "L", [0.1, 0.1]),
        (0, "L", [0.1, 0.1]),
        (0, "L", [1.5, 0.0]),
        (0, "R", [0.0, 0.0, 0.0]),
        (-1, "L", [30.0, 60.0]),
        (100_000, "R", [15.0, -3.13, 0.0]),
        (100_000, "R", [15.0, -2.1, 0.0]),
        (1_000_000, "L", [0.0, 0.0]),
        (1_000_001, "L", [0.0, 0.0]),
        (1_500_000, "L", [-100.0, 1.0]),
        (300_000, "L", [1e200, -1e200]),
    ]
    return [
        dict(
            detection_id=-i - 1,
            station_id=777,
            ts_us=START_US + offset_us,
            sensor_type=sensor,
            z=z,
        )
        for i, (offset_us, sensor, z) in enumerate(measurements)
    ]
