"""Look up each track's station and that station's filter settings."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame

from trackweave.config import DEFAULT_CONFIG, SETTING_NAMES, FilterConfig
from trackweave.functions.numbers import double, is_finite
from trackweave.operators.frames import derive
from trackweave.operators.ordered import SEQ_BLOCK

# Tells a tracker to read every setting from the column of the same name.
CONFIG_FROM_COLUMNS = FilterConfig(*SETTING_NAMES)

_MAX_CONFIGS = 10_000

# Maximum salt buckets per track in a lookup join, however sparse its sequence numbers are.
_MAX_SHARES = 4096


def with_station(df: DataFrame, tracks: DataFrame) -> DataFrame:
    """Add each track's ``station_id``, or null if it is unknown.

    The tracks table grows with the data, so it has no broadcast hint. Spark broadcasts it while it
    is small; beyond that, adaptive query execution splits the skewed partitions of long tracks.
    """
    return df.join(tracks.select("track_id", "station_id"), "track_id", "left")


def with_known_station(df: DataFrame, tracks: DataFrame) -> DataFrame:
    """Like ``with_station``, but drop tracks whose station is unknown."""
    return with_station(df, tracks).filter("station_id IS NOT NULL")


def join_by_track(readings: DataFrame, track_lookup: DataFrame, how: str) -> DataFrame:
    """Run a salted inner or left join on ``track_id`` to distribute long tracks across tasks.

    A track's lookup row is replicated for each ``seq`` block in which it has readings. This scans
    the readings' keys twice, so ``with_station`` is cheaper for rows that are costly to compute.
    """
    if "seq" not in readings.columns:
        return readings.join(track_lookup, "track_id", how)
    join_keys = ["track_id", "_share"]
    salted_readings = derive(
        readings, _share=f"pmod(xxhash64({SEQ_BLOCK}), {_MAX_SHARES})"
    )
    salted_lookup = (
        salted_readings.select(join_keys).distinct().join(track_lookup, "track_id")
    )
    return salted_readings.join(salted_lookup, join_keys, how).drop("_share")


def readings_with_known_station(readings: DataFrame, tracks: DataFrame) -> DataFrame:
    """Like ``with_known_station``, but use ``join_by_track`` to salt long tracks."""
    known_stations = tracks.select("track_id", "station_id").filter(
        "station_id IS NOT NULL"
    )
    return join_by_track(readings, known_stations, "inner")


def fill_default_settings(configs: DataFrame) -> DataFrame:
    """Replace null, non-finite or non-positive settings with their defaults."""
    return derive(
        configs,
        **{
            name: f"if({is_finite(name)} AND {name} > 0, {name}, {double(default)})"
            for name, default in asdict(DEFAULT_CONFIG).items()
        },
    )


def with_station_settings(
    df: DataFrame, tracks: DataFrame, stations: DataFrame, configs: DataFrame
) -> DataFrame:
    """Add each track's station settings and ``config_id``, which is null for the defaults."""
    station_settings = stations.select("station_id", "config_id").join(
        configs.select("config_id", *SETTING_NAMES), "config_id"
    )
    track_settings = tracks.select("track_id", "station_id").join(
        station_settings, "station_id"
    )
    return fill_default_settings(
        join_by_track(df, track_settings.drop("station_id"), "left")
    )


def collect_configs(configs: DataFrame) -> dict[int, FilterConfig]:
    """Collect a manually maintained settings table as objects, in ascending ``config_id`` order."""
    settings_df = fill_default_settings(configs).select("config_id", *SETTING_NAMES)
    rows = settings_df.orderBy("config_id").take(_MAX_CONFIGS + 1)
    if len(rows) > _MAX_CONFIGS:
        raise ValueError(f"expected at most {_MAX_CONFIGS} filter configurations")
    return {config_id: FilterConfig(*settings) for config_id, *settings in rows}
