"""Run user-defined functions on executors, per value or per Arrow batch."""

from collections.abc import Callable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from instep.datatypes import infer_declared_type
from instep.frames import column
from instep.functions.batched import map_values
from instep.model import ColumnSpec, Table


def resolve_column(
    table: Table,
    column_name: str,
    data_type: str,
    func: Callable[..., Any],
    inputs: Sequence[str],
) -> Table:
    """Add a column computed by applying `func` to the `inputs` columns of each row."""
    spec = ColumnSpec(column_name, data_type)
    table.spec.require(*inputs)
    return table.with_column(
        spec, map_values(func, spec.spark_type, *map(column, inputs))
    )


def transform_batches(
    table: Table, func: Callable[[pa.RecordBatch], pa.RecordBatch]
) -> Table:
    """Apply `func` to each Arrow batch. It may change both the rows and the schema.

    The output schema is inferred by calling `func` on an empty batch. Columns whose name and type
    are unchanged keep their `ColumnSpec`.
    """
    empty_batch = pa.RecordBatch.from_pylist([], to_arrow_schema(table.rows.schema))
    output_schema = from_arrow_schema(func(empty_batch).schema)
    input_types = dict(table.rows.dtypes)
    unchanged_columns = [
        f.name
        for f in output_schema
        if input_types.get(f.name) == f.dataType.simpleString()
    ]
    columns = [
        (
            table.spec[f.name]
            if f.name in unchanged_columns
            else ColumnSpec(f.name, infer_declared_type(f.dataType))
        )
        for f in output_schema
    ]
    transformed_df = table.rows.mapInArrow(
        lambda batches: map(func, batches), output_schema
    )
    return Table(table.spec.with_only(columns), transformed_df)
