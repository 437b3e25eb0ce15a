"""Evaluate data association and multi-object tracking on detections that have ground truth."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from trackweave.operators.frames import derive, to_named_columns, union
from trackweave.operators.ordered import TIME_BLOCK, with_lag_lead
from trackweave.operators.stations import with_known_station
from trackweave.sources.scratch import materialize

_ORDER = ("ts_us", "sensor_type", "detection_id")


def score_associations(
    assignments_by_method: Mapping[str, DataFrame],
    detections: DataFrame,
    states: DataFrame,
    tracks: DataFrame,
    truth: DataFrame,
) -> DataFrame:
    """Compute association outcome counts, precision and recall per station and ``method``.

    ``assignments_by_method`` holds each method's ``track_id`` for every valid detection. Only
    detections with ground truth are scored. The correct track is the true object, if it has a
    valid state in ``states`` at the detection's station; otherwise no track should be assigned.
    """
    labelled_assignments = (
        df.select("detection_id", "track_id", lit(method).alias("method"))
        for method, df in assignments_by_method.items()
    )
    tracked_objects = with_known_station(states.select("track_id"), tracks).selectExpr(
        "station_id", "track_id AS object_id", "track_id AS right_id"
    )
    expected = (
        detections.select("detection_id", "station_id")
        .join(truth, "detection_id")
        .join(tracked_objects, ["station_id", "object_id"], "left")
    )
    comparison = reduce(DataFrame.union, labelled_assignments).join(
        expected, "detection_id"
    )
    counts = comparison.groupBy("station_id", "method").agg(
        *to_named_columns(
            n_scored="count(*)",
            n_right="count_if(track_id = right_id)",
            n_wrong="count_if(track_id != right_id)",
            n_missed="count_if(track_id IS NULL AND right_id IS NOT NULL)",
            n_spurious="count_if(track_id IS NOT NULL AND right_id IS NULL)",
            n_refused="count_if(track_id IS NULL AND right_id IS NULL)",
        )
    )
    return derive(
        counts,
        precision="try_divide(n_right, n_right + n_wrong + n_spurious)",
        recall="try_divide(n_right, n_right + n_wrong + n_missed)",
    )


def score_tracks(tracked_detections: DataFrame, truth: DataFrame) -> DataFrame:
    """Count tracking errors against ground truth per station, with totals under a null station.

    A switch is an object that changes track, and a mix-up is a track that changes object. An
    unconfirmed real detection is a miss, and confirmed clutter (an echo) is a false alarm. A
    confirmed track is false if most of its detections are clutter.
    """
    labelled_detections = materialize(
        tracked_detections.select(
            "station_id", *_ORDER, "first_detection_id", "confirmed"
        )
        .withColumnRenamed("first_detection_id", "track")
        .join(truth, "detection_id")
    )
    real_detections = labelled_detections.filter("object_id IS NOT NULL")

    def aggregate_with_lag(key: str, column: str, **count_exprs: str) -> DataFrame:
        keys = ["station_id", key]
        lagged = with_lag_lead(
            real_detections, keys, _ORDER, TIME_BLOCK, previous={"before": column}
        )
        return lagged.groupBy("station_id").agg(*to_named_columns(**count_exprs))

    track_aggs = {
        "n_real": "count(object_id)",
        "n_echoes": "count_if(object_id IS NULL)",
        "n_missed": "count_if(object_id IS NOT NULL AND NOT confirmed)",
        "n_false_alarms": "count_if(object_id IS NULL AND confirmed)",
        "n_tracks": "bigint(bool_or(confirmed))",
        "n_false_tracks": "bigint(bool_or(confirmed) AND 2 * count(object_id) < count(*))",
    }
    partial_counts = [
        labelled_detections.groupBy("station_id", "track").agg(
            *to_named_columns(**track_aggs)
        ),
        aggregate_with_lag(
            "track", "object_id", n_mixups="count_if(object_id != before)"
        ),
        aggregate_with_lag(
            "object_id",
            "track",
            n_objects="count_if(before IS NULL)",
            n_switches="count_if(track != before)",
        ),
    ]
    metrics = dict.fromkeys(
        ["n_real", "n_echoes", "n_objects", "n_switches", "n_mixups", *track_aggs]
    )
    total_aggs = to_named_columns(**{name: f"nvl(sum({name}), 0)" for name in metrics})
    by_station = materialize(
        reduce(union, partial_counts).groupBy("station_id").agg(*total_aggs)
    )
    error_count = "n_switches + n_mixups + n_missed + n_false_alarms"
    overall = by_station.agg(*total_aggs)
    return derive(
        union(by_station, overall), accuracy=f"1 - try_divide({error_count}, n_real)"
    )
