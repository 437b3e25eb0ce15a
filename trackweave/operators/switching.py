"""Track manoeuvring objects with an interacting multiple model (IMM) filter."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from trackweave.config import DEFAULT_CONFIG, FilterConfig
from trackweave.functions.geometry import wrap_angle
from trackweave.kernel.models import IMMModel
from trackweave.operators.frames import derive
from trackweave.operators.tracking import Tracker
from trackweave.schemas import STATE_COLUMNS


def track_switching(
    readings: DataFrame,
    configs: dict[int, FilterConfig],
    tracker: Tracker = Tracker(model=IMMModel(proper_angles=True)),
) -> DataFrame:
    """Run one filter per noise configuration and weight their estimates by mode probability.

    Returns the combined state after each reading, with yaw wrapped, the most likely ``config_id``
    at that point, and its probability ``config_weight``.
    """
    ids_sql = (
        ", ".join(f"bigint('{config_id}')" for config_id in configs) or "bigint(NULL)"
    )
    mode_configs = tuple(configs.values()) or (DEFAULT_CONFIG,)
    estimates = replace(tracker, config=mode_configs).estimates(
        readings, [*STATE_COLUMNS, "weight"]
    )
    weighted_state = {
        name: " + ".join(
            f"get(weight, {i}) * get({name}, {i})" for i in range(len(mode_configs))
        )
        for name in STATE_COLUMNS
    }
    return derive(
        estimates,
        **(weighted_state | {"yaw": wrap_angle(weighted_state["yaw"])}),
        config_id=f"element_at(array({ids_sql}), int(array_position(weight, array_max(weight))))",
        config_weight="array_max(weight)",
    ).drop("weight")
