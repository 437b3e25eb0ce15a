from __future__ import annotations

import math

import pytest

from tests import brute_force, brute_lines
from tests.brute_force import STATE_COLUMNS, flat, position_error, rms
from tests.support import assert_rows_equal, datetime_to_micros
from trackweave.operators.tracking import Tracker
from trackweave.plans import history, quality
from trackweave.sources.tables import read_table

READING_KEY = "track_id seq"


def test_batch_tracking_matches_sequential_filter(result_of, filtered):
    assert_rows_equal(result_of(history.track_batch), flat(filtered), READING_KEY)


def test_report_round_trips_through_csv(result_of, filtered):
    expected = [
        row
        | dict(zip(("p1", "p2"), brute_force.measured_position(row)))
        | {
            name: None
            for name in ("px_gt", "py_gt")
            if not brute_force.is_finite(row[name])
        }
        for row in flat(filtered)
    ]
    assert_rows_equal(result_of(history.track_report), expected, READING_KEY)


def test_fuse_logs_batch_summarizes_every_log(result_of, tables):
    lines = brute_lines.split_log_lines(tables["sensor_logs"])
    reports = brute_lines.fuse_tracks(
        [row | brute_lines.parse_line(row["line"]) for row in lines], "log_id"
    )
    lines_by_log = brute_force.group_rows(lines, "log_id")
    expected = []
    for log in tables["sensor_logs"]:
        report = reports.get(log["log_id"], [])
        n_lines = len(lines_by_log[log["log_id"]])
        counts = dict(
            n_lines=n_lines, n_rejected=n_lines - len(report), n_reported=len(report)
        )
        last = report[-1] if report else dict.fromkeys(STATE_COLUMNS)
        expected.append(
            last | log | counts | dict(position_rmse=rms(map(position_error, report)))
        )
    assert_rows_equal(result_of(history.fuse_logs_batch), expected, "log_id")


def test_reports_innovation_for_each_update(result_of, filtered):
    expected = [
        row | dict(zip(("r0", "r1", "r2"), [*row["residual"], None]))
        for rows in filtered.values()
        for row in rows[1:]
    ]
    assert_rows_equal(result_of(history.reading_innovations), expected, READING_KEY)


def test_backfill_matches_full_run_in_event_time_order(result_of, tables):
    expected = []
    for rows in brute_force.run_all_tracks(
        tables["readings"], brute_force.by_time
    ).values():
        rewritten = any(
            datetime_to_micros(row["received_at"]) - row["ts_us"] > 600_000
            for row in rows
        )
        expected += [row | dict(rewritten=rewritten) for row in rows]
    assert_rows_equal(result_of(history.backfill_late_readings), expected, READING_KEY)


def test_tracking_uses_station_config(result_of, tables, station_of):
    configs = {row["config_id"]: row for row in tables["filter_configs"]}
    config_by_station = {
        row["station_id"]: configs.get(row["config_id"]) for row in tables["stations"]
    }
    expected = []
    for track_id, rows in brute_force.group_valid_readings(tables["readings"]).items():
        config = config_by_station.get(station_of(track_id))
        estimates = brute_force.run(rows, brute_force.resolve_settings(config))
        expected += [
            row | dict(config_id=config and config["config_id"]) for row in estimates
        ]
    assert_rows_equal(result_of(history.track_by_station_config), expected, READING_KEY)


def test_tracking_with_wrapped_angles_matches_reference(result_of, tables):
    estimates = flat(brute_force.run_all_tracks(tables["readings"], proper_angles=True))
    expected = [row | dict(yaw=brute_force.wrap_angle(row["yaw"])) for row in estimates]
    assert_rows_equal(result_of(history.track_wrapped_angles), expected, READING_KEY)


def test_gating_rejects_isolated_outliers(result_of, tables):
    expected = flat(brute_force.run_all_tracks(tables["readings"], gate=30))
    assert any(row["gated"] for row in expected)
    assert_rows_equal(result_of(history.track_gated), expected, READING_KEY)


def test_calibrated_tracking_removes_fitted_bias(result_of, tables, station_of):
    fits = {row["station_id"]: row for row in result_of(quality.calibrate_radar)}

    def remove_bias(row):
        fit = fits.get(station_of(row["track_id"]))
        z = row["z"]
        is_valid_fit = (
            fit and fit["range_gain"] is not None and abs(fit["range_gain"]) < 0.5
        )
        if not is_valid_fit or row["sensor_type"] == "L" or z[0] == 0:
            return row | dict(corrected=False)
        rho = (z[0] - fit["range_offset"]) / (1 + fit["range_gain"])
        return row | dict(corrected=True, z=[rho, z[1] - fit["bearing_offset"], z[2]])

    readings = [
        remove_bias(row) for row in tables["readings"] if brute_force.is_valid(row)
    ]
    assert_rows_equal(
        result_of(history.track_calibrated),
        flat(brute_force.run_all_tracks(readings)),
        READING_KEY,
    )


def test_smoothing_matches_backward_recursion(result_of, filtered):
    expected = [row for rows in filtered.values() for row in brute_force.smooth(rows)]
    assert_rows_equal(result_of(history.smooth_tracks), expected, READING_KEY)


def test_blended_configs_have_lower_rmse_than_default(result_of, tables, filtered):
    blended = {
        (r["track_id"], r["seq"]): r for r in result_of(history.track_switching_configs)
    }
    baseline = flat(filtered)
    assert len(blended) == len(baseline)
    errors = (
        position_error(row | blended[row["track_id"], row["seq"]]) for row in baseline
    )
    assert rms(errors) < rms(map(position_error, baseline))
    config_ids = {row["config_id"] for row in tables["filter_configs"]}
    for row in blended.values():
        assert row["config_id"] in config_ids
        assert 1 / len(config_ids) - 1e-9 <= row["config_weight"] <= 1


def cut_early(spark, data_dir):
    tracker = Tracker(task_rows=600, seam_tolerance=history.SEAM_TOLERANCE)
    return tracker.estimates(read_table(spark, data_dir, "readings"))


@pytest.mark.parametrize("query", [history.track_long_approx, cut_early])
def test_chunked_approximation_is_within_tolerance_of_exact_filter(
    query, result_of, filtered
):
    expected = [
        row
        | dict(
            vx=row["vel"] * math.cos(row["yaw"]), vy=row["vel"] * math.sin(row["yaw"])
        )
        for row in flat(filtered)
    ]
    assert_rows_equal(result_of(query), expected, READING_KEY, tolerance=1e-4)
