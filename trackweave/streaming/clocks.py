"""Measure how long a track has been idle, without a watermark that would drop late rows.

A source only guarantees order within a partition, so one track may lag minutes behind another. A
track's idle time is therefore how far stream time (the latest received time in the whole stream)
has advanced since the last batch that contained a row for that track.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from trackweave.functions.numbers import seconds_between
from trackweave.operators.frames import derive


def with_received_time(new_rows: DataFrame) -> DataFrame:
    """Add ``received_us``, and a null ``heard_us`` that marks the rows as new in this batch."""
    return derive(
        new_rows, received_us="unix_micros(received_at)", heard_us="bigint(NULL)"
    )


def with_idle_time(df: DataFrame) -> DataFrame:
    """Fill null ``heard_us`` with the stream time, and add the seconds since it as ``silence``."""
    [stream_time_us] = df.selectExpr(
        "nvl(max(greatest(received_us, heard_us)), 0)"
    ).first()
    filled = derive(df, heard_us=f"nvl(heard_us, {stream_time_us}L)")
    return derive(filled, silence=seconds_between("heard_us", f"{stream_time_us}L"))
