"""An ``applyInPandasWithState`` wrapper for functions that process many tracks per Arrow table."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from trackweave.kernel.arrays import concat_tables
from trackweave.operators.frames import OUTPUT_BATCH_ROWS, to_ddl, derive

# Maps a group's (new rows, state) to (output, new state). The state is None on the first call.
Updater = Callable[[pa.Table, pa.Table | None], tuple[pa.Table, pa.Table]]


def map_with_state(
    df: DataFrame,
    group_exprs: Sequence[str],
    update_fn: Updater,
    output: Mapping[str, str],
    identity: Sequence[str],
) -> DataFrame:
    """Call ``update_fn(new_rows, state)`` for each group with new rows.

    ``output`` maps the result's columns to their types. Rows with equal ``identity`` columns are
    duplicates; most are dropped as they stream in, so that they can't exhaust a task's memory.
    Inside ``update_fn``, timestamps are epoch microseconds.
    """
    micros_df = derive(
        df,
        **{
            name: f"unix_micros(`{name}`)"
            for name in _timestamp_columns(dict(df.dtypes))
        },
    )
    schema = to_arrow_schema(micros_df.schema)
    group_columns = {f"_group_{i}": expr for i, expr in enumerate(group_exprs)}

    # pandas would cast integers with nulls to floats, so pass the nulls in separate mask columns.
    integer_columns = [
        field.name for field in schema if pa.types.is_integer(field.type)
    ]
    masked_df = derive(
        micros_df,
        **group_columns,
        **{name: f"coalesce(`{name}`, 0Y)" for name in integer_columns},
        **{_null_mask_column(name): f"`{name}` IS NULL" for name in integer_columns},
    )
    dedup_keys = [
        *identity,
        *(_null_mask_column(name) for name in identity if name in integer_columns),
    ]

    timestamp_columns = _timestamp_columns(output)
    result = masked_df.groupBy(*group_columns).applyInPandasWithState(
        _GroupStateAdapter(update_fn, schema, dedup_keys, list(output)).apply,
        to_ddl({**output, **dict.fromkeys(timestamp_columns, "bigint")}),
        "packed BINARY",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    return derive(
        result, **{name: f"timestamp_micros(`{name}`)" for name in timestamp_columns}
    )


@dataclass(frozen=True)
class _GroupStateAdapter:
    """Adapts an Arrow-based ``Updater`` to Spark's pandas DataFrames and ``GroupState``."""

    update: Updater
    schema: pa.Schema
    identity: list[str]
    output: list[str]

    def apply(
        self, key: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        chunks = (self._to_arrow(pdf) for pdf in pdf_iter if not pdf.empty)
        new_rows = concat_tables(self.schema.empty_table(), *chunks)
        output, new_state = self.update(
            new_rows, _deserialize_table(*state.get) if state.exists else None
        )
        state.update((_serialize_table(new_state),))
        for batch in output.select(self.output).to_batches(OUTPUT_BATCH_ROWS):
            yield batch.to_pandas(integer_object_nulls=True)

    def _to_arrow(self, pdf: pd.DataFrame) -> pa.Table:
        pdf = pdf.drop_duplicates(self.identity)
        columns = {
            field.name: pa.array(
                pdf[field.name], field.type, pdf.get(_null_mask_column(field.name))
            )
            for field in self.schema
        }
        return pa.table(columns)


def _timestamp_columns(column_types: Mapping[str, str]) -> list[str]:
    return [name for name, dtype in column_types.items() if dtype == "timestamp"]


def _null_mask_column(column: str) -> str:
    return f"_null_{column}"


def _serialize_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table.combine_chunks())
    return sink.getvalue().to_pybytes()


def _deserialize_table(serialized: bytes) -> pa.Table:
    return pa.ipc.open_stream(bytes(serialized)).read_all()
