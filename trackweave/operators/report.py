"""Build the report that compares each estimate with the measured and ground truth positions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from trackweave.functions.geometry import POSITION_ERROR
from trackweave.functions.numbers import rms
from trackweave.operators.frames import to_named_columns, union
from trackweave.operators.readings import with_measured_position
from trackweave.schemas import (
    REPORT_COLUMNS,
    STATE_COLUMNS,
    TRACK_KEY,
    TRUE_POSITION_COLUMNS,
)

# Reading columns that must be passed through to the estimates to build the report.
REPORT_PASSTHROUGH_COLUMNS = ("sensor_type", "z0", "z1", *TRUE_POSITION_COLUMNS)


def track_report(
    estimates: DataFrame, identity: Sequence[str] = (*TRACK_KEY, "seq")
) -> DataFrame:
    """Select the ``identity`` columns, if any, followed by the nine report columns."""
    return with_measured_position(estimates).select(*identity, *REPORT_COLUMNS)


def summarize_logs(
    empty_logs: DataFrame, parsed: DataFrame, report: DataFrame
) -> DataFrame:
    """Return each log's read, rejected and reported line counts, final state and position RMSE."""
    line_counts = parsed.groupBy("log_id").agg(
        *to_named_columns(n_lines="count(*)", n_rejected="count(reject_reason)")
    )
    last_state = {name: f"max_by({name}, seq)" for name in STATE_COLUMNS}
    report_stats = report.groupBy("log_id").agg(
        *to_named_columns(
            n_reported="count(*)", **last_state, position_rmse=rms(POSITION_ERROR)
        )
    )
    summary = union(line_counts, empty_logs).join(report_stats, "log_id", "left")
    return summary.fillna(0, ["n_lines", "n_rejected", "n_reported"])
