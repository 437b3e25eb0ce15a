"""Tests that station, config and bias lookup joins avoid partition skew on long tracks."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import simulate_readings, create_df, collect_rows
from trackweave.config import SETTING_NAMES
from trackweave.operators import calibration, stations, tuning
from trackweave.session import temporary_settings

N_ROWS = 200


@pytest.fixture(autouse=True)
def plain_shuffles(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with temporary_settings(spark, settings):
        yield


@pytest.fixture
def readings(spark):
    return create_df(
        spark, simulate_readings(1, N_ROWS, seqs=range(0, 10**8, 30_000))
    ).repartition(8)


@pytest.fixture
def tracks(spark):
    return create_df(spark, [(1, 7, None)], "tracks")


def assert_evenly_partitioned(df) -> None:
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == N_ROWS and max(partition_sizes) < N_ROWS / 2


def test_noise_tuning_input_is_evenly_partitioned_on_every_pass(
    readings, tracks, monkeypatch
):
    original_station_costs = tuning._station_costs

    def station_costs_spy(readings_df, *args):
        assert_evenly_partitioned(readings_df)
        return original_station_costs(readings_df, *args)

    monkeypatch.setattr(tuning, "_station_costs", station_costs_spy)
    [tuned] = collect_rows(tuning.tune_process_noise(readings, tracks))
    assert (tuned["station_id"], tuned["n_steps"]) == (7, N_ROWS - 1)


def test_station_settings_lookup_avoids_skew_on_long_track(spark, readings, tracks):
    stations_df = create_df(spark, [(7, 3)], "station_id long, config_id long")
    configs_df = stations_df.selectExpr(
        "config_id", *(f"2D AS {name}" for name in SETTING_NAMES)
    )
    configured_df = stations.with_station_settings(
        readings, tracks, stations_df, configs_df
    )
    assert_evenly_partitioned(configured_df)
    assert set(configured_df.select("config_id", "std_a").collect()) == {(3, 2.0)}


def test_radar_bias_removal_avoids_skew_on_long_track(spark, readings, tracks):
    schema = (
        "station_id long, range_offset double, range_gain double, bearing_offset double"
    )
    calibration_df = create_df(spark, [(7, 1.0, 0.1, 0.0)], schema)
    corrected_df = calibration.remove_radar_bias(readings, tracks, calibration_df)
    assert_evenly_partitioned(corrected_df)
    assert corrected_df.filter("corrected").count() == N_ROWS // 2
