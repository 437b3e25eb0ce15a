"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
import random
from datetime import UTC, datetime, timedelta

import pyarrow.parquet as pq

from tests import brute_force
from trackweave.schemas import TABLE_SCHEMAS

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
START_US = 1_741_735_000_000_000


class LazyTables(dict):
    """Cache of a directory's Parquet tables, each loaded as a list of dicts on first access."""

    def __init__(self, folder: str) -> None:
        super().__init__()
        self.folder = folder

    def __missing__(self, name: str) -> list[dict]:
        self[name] = pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        return self[name]


def micros_to_datetime(us: int) -> datetime:
    return EPOCH + timedelta(microseconds=us)


def datetime_to_micros(timestamp: datetime) -> int:
    return (timestamp - EPOCH) // timedelta(microseconds=1)


def make_reading(
    track_id, seq, ts_us, sensor_type, z, ground_truth=(None,) * 4, received_us=None
) -> dict:
    received_us = START_US + 1000 * seq if received_us is None else received_us
    return dict(
        track_id=track_id,
        seq=seq,
        ts_us=ts_us,
        sensor_type=sensor_type,
        z=z and [None if value is None else float(value) for value in z],
        **dict(zip(("px_gt", "py_gt", "vx_gt", "vy_gt"), ground_truth)),
        received_at=micros_to_datetime(received_us),
    )


def make_state(track_id, x, variances=(1, 1, 1, 1, 1), ts_us=START_US, seq=0) -> dict:
    cov = [float(variances[i // 6]) if i % 6 == 0 else 0.0 for i in range(25)]
    return dict(
        track_id=track_id,
        seq=seq,
        ts_us=ts_us,
        x=[float(value) for value in x],
        cov=cov,
    )


def simulate_readings(
    track_id,
    n_readings,
    x=(40, -10, 2, 0, 0.15),
    start_us=START_US,
    period_us=100_000,
    seqs=None,
):
    """Simulate noisy, alternating lidar and radar readings of an object turning from initial state ``x``."""
    gauss = random.Random(f"{track_id} {n_readings}").gauss
    rows = []
    for i, seq in zip(range(n_readings), seqs or range(n_readings)):
        px, py, vel, yaw, _ = true_state = brute_force.move(x, i * period_us / 1e6)
        if i % 2:
            z = [
                gauss(*pair)
                for pair in zip(
                    brute_force.state_to_radar(true_state), (0.3, 0.03, 0.3)
                )
            ]
        else:
            z = [gauss(px, 0.15), gauss(py, 0.15)]
        ts_us = start_us + i * period_us
        ground_truth = (px, py, vel * math.cos(yaw), vel * math.sin(yaw))
        rows.append(
            make_reading(
                track_id, seq, ts_us, "LR"[i % 2], z, ground_truth, ts_us + 20_000
            )
        )
    return rows


def create_df(spark, rows, table_or_schema: str = "readings"):
    """Create a DataFrame from rows, using a named table's schema or an explicit schema."""
    return spark.createDataFrame(
        rows, TABLE_SCHEMAS.get(table_or_schema, table_or_schema)
    )


def collect_rows(df) -> list[dict]:
    return df.toArrow().to_pylist()


def assert_rows_equal(
    actual, expected, key_columns, tolerance=1e-6, columns=None
) -> None:
    """Assert that both inputs have the same unique keys and matching values.

    Only ``columns`` are compared, defaulting to all columns in the actual rows.
    """

    def index_by_key(rows):
        rows_by_key = {
            tuple(row[name] for name in key_columns.split()): row for row in rows
        }
        assert len(rows_by_key) == len(rows), "a key occurs twice"
        return rows_by_key

    actual, expected = index_by_key(list(actual)), index_by_key(list(expected))
    extra = actual.keys() - expected.keys()
    missing = expected.keys() - actual.keys()
    assert (
        not extra and not missing
    ), f"surplus {list(extra)[:5]}, missing {list(missing)[:5]}"
    mismatches = [
        (key, name, row[name], expected[key][name])
        for key, row in actual.items()
        for name in columns or row
        if not _is_close(row[name], expected[key][name], tolerance)
    ]
    assert not mismatches, f"{len(mismatches)} values differ, such as {mismatches[:5]}"


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    if isinstance(actual, list) and expected is not None:
        return all(
            _is_close(*pair, tolerance) for pair in zip(actual, expected, strict=True)
        )
    return actual == expected
