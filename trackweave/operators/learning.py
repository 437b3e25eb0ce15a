"""Machine learning models trained on tracker estimates.

Supervised models hold out whole tracks, so that they can be evaluated on unseen objects, and then
score every row.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit

from trackweave.functions.geometry import VELOCITY, by_sensor, norm
from trackweave.functions.numbers import double, is_finite, finite_or_null
from trackweave.kernel.models import GatedModel
from trackweave.operators.accuracy import forecast_backtest
from trackweave.operators.calibration import (
    ASSUMED_NOISE,
    HAS_ERRORS,
    OUTLIER_STDDEVS,
    reading_errors,
)
from trackweave.operators.frames import derive, to_named_columns
from trackweave.operators.paths import MOTION_SUMMARY
from trackweave.operators.smoothing import smooth_tracks
from trackweave.operators.tracking import Tracker
from trackweave.schemas import MEASUREMENT_COLUMNS, STATE_COLUMNS, TRUTH_COLUMNS
from trackweave.sources.scratch import materialize

DEFAULT_HOLDOUT_CONDITION = "track_id % 5 = 0"

# Robust to outliers and objects behind the sensor, which would otherwise distort the features.
_GATED_TRACKER = Tracker(model=GatedModel(proper_angles=True))


def learn_forecast(
    readings: DataFrame, held_out: str = DEFAULT_HOLDOUT_CONDITION
) -> DataFrame:
    """Fit a correction to the baseline one-second forecast and evaluate both against ground truth.

    The baseline extrapolation consists of a linear term and a turn term. The model learns a
    coefficient for each, and how those differ early in a track. Both axes share the coefficients,
    so the model has no directional bias.
    """
    estimates = Tracker().estimates(readings, [*STATE_COLUMNS, "step"])
    dataset = materialize(
        derive(forecast_backtest(estimates, readings), held_out=held_out)
    )

    def build_feature_exprs(axis: str) -> list[str]:
        linear = f"({VELOCITY[f'v{axis}']} * dt)"
        turn = f"(coast_{axis} - p{axis} - {linear})"
        return [linear, turn, f"{linear} / (1 + step / 4)", f"{turn} / (1 + step / 4)"]

    stack_args = ", ".join(
        f"{', '.join(build_feature_exprs(a))}, p{a}_gt - coast_{a}" for a in "xy"
    )
    feature_names = ["run", "bend", "young_run", "young_bend"]
    train_df = dataset.filter(
        f"NOT held_out AND {is_finite('coast_error', 'vel * vel')}"
    ).selectExpr(
        f"stack(2, {stack_args}) AS ({', '.join(feature_names)}, miss)",
        # Downweight diverged tracks so that they don't dominate the fit.
        "pow(greatest(1, coast_error / 5, abs(vel) / 20), -2) AS weight",
    )
    coefficients = _fit_least_squares(
        train_df, feature_names, target="miss", weight="weight"
    )

    def build_forecast_expr(axis: str) -> str:
        return f"coast_{axis} + coalesce({finite_or_null(_dot(coefficients, build_feature_exprs(axis)))}, 0)"

    return derive(
        dataset, px=build_forecast_expr("x"), py=build_forecast_expr("y")
    ).selectExpr(
        "track_id",
        "seq",
        "target_seq",
        "held_out",
        "coast_error AS baseline_error",
        "px",
        "py",
        f"{norm('px - px_gt', 'py - py_gt')} AS error_m",
    )


def detect_bad_readings(
    readings: DataFrame, held_out: str = DEFAULT_HOLDOUT_CONDITION
) -> DataFrame:
    """Score each valid reading's outlier probability from its distance to the smoothed path.

    ``is_bad`` is the label and is null without ground truth. Ground truth is never a feature.
    """
    smoothed = smooth_tracks(
        readings,
        _GATED_TRACKER,
        carry=["sensor_type", *MEASUREMENT_COLUMNS, *TRUTH_COLUMNS],
        keep_broken=True,
    )
    dataset = materialize(
        smoothed.selectExpr(
            "track_id",
            "seq",
            f"{held_out} AS held_out",
            f"if({HAS_ERRORS}, {_max_normalized_error(*TRUTH_COLUMNS)} > {OUTLIER_STDDEVS}, NULL) AS is_bad",
            f"log1p(least({_max_normalized_error('px', 'py', *VELOCITY.values())}, 1e3)) AS surprise",
            "double(sensor_type = 'R') AS radar",
        )
    )
    feature_exprs = ["surprise", "radar", "surprise * radar"]
    # Aggregate similar examples into weighted rows to keep the training set small.
    train_df = materialize(
        dataset.filter("NOT held_out AND is_bad IS NOT NULL")
        .groupBy(
            "radar",
            *to_named_columns(surprise="round(surprise, 2)", label="double(is_bad)"),
        )
        .count()
        .coalesce(1)
    )

    # Fallback if either class is missing: the score is 0.5 at the label's outlier threshold.
    log_odds = f"4 * (surprise - log1p({OUTLIER_STDDEVS}))"
    if train_df.selectExpr("min(label) < max(label)").first()[0]:
        regression = LogisticRegression(weightCol="count", regParam=1e-5, tol=1e-4)
        model = regression.fit(_with_features(train_df, feature_exprs))
        log_odds = (
            f"{double(model.intercept)} + {_dot(model.coefficients, feature_exprs)}"
        )
    return derive(dataset, score=f"1 / (1 + exp(-({log_odds})))").drop(
        "surprise", "radar"
    )


def classify_objects(
    readings: DataFrame,
    tracks: DataFrame,
    held_out: str = DEFAULT_HOLDOUT_CONDITION,
    seed: int = 1,
) -> DataFrame:
    """Predict each track's ``object_class`` from its estimated motion, with a random forest."""
    after_warm_up = "FILTER (WHERE step >= 8)"
    features = {
        **MOTION_SUMMARY,
        "settled_speed": f"coalesce(avg(abs(vel)) {after_warm_up}, max(abs(vel)))",
        "speed_spread": f"stddev_pop(abs(vel)) {after_warm_up}",
        "settled_turn": f"avg(abs(yaw_rate)) {after_warm_up}",
        "cornering": f"avg(abs(vel * yaw_rate)) {after_warm_up}",
        "ground_speed": "try_divide(sqrt(var_pop(px) + var_pop(py)), stddev_pop(ts_us / 1e6))",
        "peak_range_rate": "max(abs(z2))",
        "n_estimates": "count(*)",
    }
    dataset = materialize(
        _GATED_TRACKER.estimates(readings, [*STATE_COLUMNS, "step"], carry=["z2"])
        .groupBy("track_id")
        .agg(*to_named_columns(**features))
        .join(tracks.select("track_id", "object_class"), "track_id", "left")
        .transform(derive, held_out=held_out)
        .sortWithinPartitions("track_id")
        .transform(
            _with_features,
            [f"coalesce({finite_or_null(name)}, -1)" for name in features],
        )
    )
    output_columns = ["track_id", "held_out", "object_class", "predicted_class"]
    train_df = dataset.filter("NOT held_out AND object_class IS NOT NULL")
    indexer = StringIndexer(inputCol="object_class", outputCol="label").fit(train_df)
    if len(indexer.labels) < 2:
        only_class = lit(next(iter(indexer.labels), None)).cast("string")
        return dataset.withColumn("predicted_class", only_class).select(output_columns)

    classifier = RandomForestClassifier(
        numTrees=40, maxDepth=6, minInstancesPerNode=2, seed=seed
    )
    predictions = classifier.fit(indexer.transform(train_df)).transform(dataset)
    label_converter = IndexToString(inputCol="prediction", outputCol="predicted_class")
    return (
        label_converter.setLabels(indexer.labels)
        .transform(predictions)
        .select(output_columns)
    )


def cluster_motion_patterns(
    estimates: DataFrame, k: int = 4, min_estimates: int = 10, restarts: int = 6
) -> DataFrame:
    """Cluster tracks by standardised speeds and turn rate, using the best of several k-means runs.

    Runs are ranked by their number of empty clusters first, then by training cost.
    """
    # Round off floating-point noise between identical tracks, which standardising would amplify.
    rounded_exprs = (f"round({sql}, 10)" for sql in MOTION_SUMMARY.values())
    features = dict(zip(("f_speed", "f_peak", "f_turn"), rounded_exprs))
    summaries = materialize(
        estimates.groupBy("track_id")
        .agg(*to_named_columns(n="count(*)", **features))
        .filter(f"n >= {min_estimates}")
        .drop("n")
    )
    n_tracks, *feature_stats = summaries.selectExpr(
        "count(*)", *(f"(avg({name}), stddev_pop({name}))" for name in features)
    ).first()
    if not n_tracks:
        return derive(summaries, cluster_id="0", centre_distance="0D")

    standardised = {
        name: f"({name} - {double(mean)}) / {double(std)}" if std else "0D"
        for name, (mean, std) in zip(features, feature_stats)
    }
    dataset = _with_features(derive(summaries, **standardised), features)

    @inheritable_thread_target(dataset.sparkSession)
    def fit_kmeans(seed: int) -> tuple:
        model = KMeans(k=k, seed=seed, tol=1e-2, predictionCol="cluster_id").fit(
            dataset
        )
        n_empty = k - np.count_nonzero(model.summary.clusterSizes)
        return n_empty, model.summary.trainingCost, seed, model

    with ThreadPoolExecutor(restarts) as pool:
        *_, best_model = min(pool.map(fit_kmeans, range(restarts)))
    predictions = best_model.transform(dataset)
    centroids = predictions.groupBy("cluster_id").agg(
        *to_named_columns(**{f"mean_{name}": f"avg({name})" for name in features})
    )
    squared_distance = " + ".join(f"pow({name} - mean_{name}, 2)" for name in features)
    # There are at most k centroids, so they are safe to broadcast.
    return predictions.join(broadcast(centroids), "cluster_id").selectExpr(
        "track_id",
        *features,
        "cluster_id",
        f"sqrt({squared_distance}) AS centre_distance",
    )


def _with_features(rows: DataFrame, feature_exprs: Iterable[str]) -> DataFrame:
    vector = array_to_vector(expr(f"array({', '.join(map(double, feature_exprs))})"))
    return rows.withColumn("features", vector)


def _fit_least_squares(
    rows: DataFrame, features: Sequence[str], target: str, weight: str
) -> np.ndarray:
    """Solve the weighted normal equations, built in one aggregation. Empty input gives zeros."""
    sum_exprs = [
        f"coalesce(sum({weight} * {a} * {b}), 0)"
        for a in features
        for b in [*features, target]
    ]
    moments = np.reshape(rows.selectExpr(*sum_exprs).first(), (len(features), -1))
    return np.linalg.lstsq(moments[:, :-1], moments[:, -1], rcond=1e-10)[0]


def _dot(weights: Iterable[float], terms: Sequence[str]) -> str:
    return (
        "("
        + " + ".join(f"{double(w)} * {term}" for w, term in zip(weights, terms))
        + ")"
    )


def _max_normalized_error(px: str, py: str, vx: str, vy: str) -> str:
    """Build SQL for a reading's largest error against a state, in assumed standard deviations."""
    errors = reading_errors(px, py, vx, vy)
    scaled_errors = {
        sensor: ", ".join(
            f"abs({errors[name]}) / {double(std)}" for name, std in noise.items()
        )
        for sensor, noise in ASSUMED_NOISE.items()
    }
    return by_sensor(
        {sensor: f"greatest({exprs})" for sensor, exprs in scaled_errors.items()}
    )
