"""Queries that train a model on historical data and apply it to the full history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackweave.operators import learning
from trackweave.plans.history import track_batch
from trackweave.sources.tables import read_table, read_tables


def learn_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a one-second position forecast and compare its error with the coasting baseline."""
    return learning.learn_forecast(read_table(spark, data_dir, "readings"))


def detect_bad_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each reading's outlier probability, training on tracks that have ground truth."""
    return learning.detect_bad_readings(read_table(spark, data_dir, "readings"))


def classify_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each object by its motion, including unlabelled objects."""
    return learning.classify_objects(
        *read_tables(spark, data_dir, "readings", "tracks")
    )


def cluster_motion_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find four motion patterns using unsupervised clustering."""
    return learning.cluster_motion_patterns(track_batch(spark, data_dir))
