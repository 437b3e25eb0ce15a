"""Streaming alerts for tracks whose readings are repeatedly inconsistent with the filter."""

from __future__ import annotations

from pyspark.sql import DataFrame

from trackweave.operators.accuracy import IS_SUSPECT
from trackweave.operators.frames import derive, union
from trackweave.operators.ordered import SEQ_BLOCK, with_lag_lead
from trackweave.operators.tracking import Tracker
from trackweave.sources.scratch import materialize
from trackweave.streaming.batches import Batch


def nis_alerts(
    batch: Batch, tracker: Tracker = Tracker(), run_length: int = 3
) -> DataFrame:
    """Emit one alert as soon as a track has ``run_length`` consecutive suspect steps.

    A step is suspect if its NIS exceeds the 95% limit. An alert contains the ``seq``, ``ts_us`` and
    position of the step that triggered it, plus the run's ``first_seq`` and ``peak_nis`` so far.
    """
    keys = tracker.keys
    step_state = batch.memory("last_steps", tracker.keys)
    estimates = batch.track(tracker, ["nis", "px", "py"], ["sensor_type"]).estimates
    steps = derive(
        estimates, back0=f"struct(seq, nis, ({IS_SUSPECT}) IS TRUE AS suspect)"
    )
    lagged = with_lag_lead(
        union(steps, step_state.recall(batch.rows)),
        keys,
        ["seq"],
        SEQ_BLOCK,
        previous={f"back{i}": ("back0", i) for i in range(1, run_length + 1)},
        following={"outdated": ("true", run_length)},
    )
    run_columns = [f"back{i}" for i in range(run_length)]
    all_suspect = " AND ".join(f"{column}.suspect" for column in run_columns)
    # Steps restored from state have a null ts_us, so they can't trigger a duplicate alert.
    is_alert = (
        f"ts_us IS NOT NULL AND {all_suspect} AND back{run_length}.suspect IS NOT TRUE"
    )
    recent_or_alerting = materialize(lagged.filter(f"outdated IS NULL OR {is_alert}"))
    step_state.update(
        recent_or_alerting.filter("outdated IS NULL").select(*keys, "seq", "back0")
    )
    peak_nis = f"array_max(array({', '.join(run_columns)}).nis) AS peak_nis"
    return recent_or_alerting.filter(is_alert).selectExpr(
        *keys,
        "seq",
        "ts_us",
        f"{run_columns[-1]}.seq AS first_seq",
        peak_nis,
        "px",
        "py",
    )
