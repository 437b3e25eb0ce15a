"""Tracking reports as headerless CSV: optional key columns followed by ``REPORT_COLUMNS``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackweave.schemas import REPORT_COLUMNS

# Use RFC 4180 quoting and no trimming, so that any track key round-trips unchanged.
CSV_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_track_csv(report: DataFrame, folder: str, append: bool = False) -> None:
    """Write a report to a new folder, or append to an existing one."""
    report.write.options(**CSV_OPTIONS).csv(
        folder, mode="append" if append else "errorifexists"
    )


def read_track_csv(
    spark: SparkSession, folder: str, identity: str = "track_id BIGINT, seq BIGINT"
) -> DataFrame:
    """Read a report. ``identity`` is the DDL schema of its key columns and may be empty."""
    fields = [identity] * bool(identity) + [f"{name} DOUBLE" for name in REPORT_COLUMNS]
    reader = spark.read.schema(", ".join(fields)).options(**CSV_OPTIONS)
    if "STRING" in identity.upper():
        # String keys may contain line breaks. An empty field is null for any nullValue, but a
        # quoted empty key stays an empty string only with a non-default nullValue.
        reader = reader.options(multiLine="true", nullValue="\0null\0")
    return reader.csv(folder)
