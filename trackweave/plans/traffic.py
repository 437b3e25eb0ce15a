"""Queries on object trajectories and interactions between objects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackweave.operators import association, encounters, paths, scoring, unlabelled
from trackweave.operators.states import initial_states
from trackweave.operators.tracking import Tracker
from trackweave.plans.history import track_batch
from trackweave.plans.inputs import read_stored_states
from trackweave.sources.scratch import materialize, create_work_folder
from trackweave.sources.tables import read_table, read_tables


def resample_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample every object's position onto a shared half-second time grid."""
    return paths.resample_tracks(track_batch(spark, data_dir))


def track_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each track's duration, distance, speed and tortuosity."""
    return paths.track_summary(track_batch(spark, data_dir))


def turn_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sustained left and right turns."""
    return paths.turn_episodes(track_batch(spark, data_dir))


def occupancy_grid_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate object counts and speeds by station and ten-metre grid cell."""
    return paths.occupancy_grid(
        track_batch(spark, data_dir), read_table(spark, data_dir, "tracks")
    )


def simplify_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write paths simplified to a half-metre tolerance; return estimates with a ``kept`` flag."""
    flagged = materialize(paths.simplify_tracks(track_batch(spark, data_dir)))
    flagged.filter("kept").drop("kept").write.parquet(
        f"{create_work_folder(spark, 'paths')}/kept"
    )
    return flagged


def close_approaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of objects that came within two metres of each other."""
    tracks = read_table(spark, data_dir, "tracks")
    return encounters.close_approaches(resample_tracks(spark, data_dir), tracks)


def collision_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of stored tracks predicted to come within two metres in the next three seconds."""
    tracks = read_table(spark, data_dir, "tracks")
    return encounters.collision_forecast(read_stored_states(spark, data_dir), tracks)


def stitch_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each track to an object by linking fragments that were reacquired under new ids."""
    readings, tracks = read_tables(spark, data_dir, "readings", "tracks")
    start_states = initial_states(readings)
    end_states = Tracker().final_states(readings)
    return encounters.stitch_tracks(start_states, end_states, tracks)


def associate_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Associate each unlabelled detection with the best-matching stored track."""
    detections, tracks = read_tables(spark, data_dir, "detections", "tracks")
    pairs = association.gated_pairs(
        detections, read_stored_states(spark, data_dir), tracks
    )
    return association.associate_detections(detections, pairs)


def assign_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the optimal one-to-one assignment of each sweep's detections to stored tracks."""
    detections, tracks = read_tables(spark, data_dir, "detections", "tracks")
    pairs = association.gated_pairs(
        detections, read_stored_states(spark, data_dir), tracks
    )
    return association.assign_detections(detections, pairs)


def track_unlabelled_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track stored and new objects from unlabelled detections, one sweep at a time."""
    detections, tracks = read_tables(spark, data_dir, "detections", "tracks")
    states = read_stored_states(spark, data_dir)
    return unlabelled.track_unlabelled_detections(detections, states, tracks)


def score_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accuracy of nearest-neighbour and one-to-one association per station."""
    detections, tracks = read_tables(spark, data_dir, "detections", "tracks")
    states = read_stored_states(spark, data_dir)
    truth = read_table(spark, data_dir, "detection_truth")
    pairs = materialize(association.gated_pairs(detections, states, tracks))
    matches_by_method = {
        "nearest": association.associate_detections(detections, pairs),
        "one_to_one": association.assign_detections(detections, pairs),
    }
    return scoring.score_associations(
        matches_by_method, detections, states, tracks, truth
    )


def score_unlabelled_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score unlabelled tracking on identity switches, mismatches, misses and false tracks."""
    truth = read_table(spark, data_dir, "detection_truth")
    return scoring.score_tracks(track_unlabelled_detections(spark, data_dir), truth)
