"""Build child tables whose rows reference their parent's row id."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import replace
from itertools import islice
from typing import Any

import pyarrow as pa
from pyspark.sql import functions as F

from instep.frames import ddl_to_arrow_schema, column, join_lookup
from instep.functions import json_values
from instep.functions.json_paths import parse_path
from instep.model import PARENT_ID, ROW_ID, ColumnSpec, Table, TableSpec
from instep.operators.records import project_columns

# Maximum rows per Arrow batch returned from Python, regardless of how many children a parent has.
CHILD_BATCH_ROWS = 10_000


def explode_child_table(
    parents: Table, child_spec: TableSpec, array_path: str, inherit: Sequence[str] = ()
) -> Table:
    """Build a child table by exploding the JSON array at `column` or `column.path`.

    The parent's `inherit` columns and the zero-based array index, `place`, are prepended.
    """
    name, *path = parse_path(array_path)
    inherited_columns = _get_inherited_columns(parents, inherit)
    indexed_spec = replace(
        child_spec, columns=[ColumnSpec("place", "int32"), *child_spec.columns]
    )
    spec = _build_child_spec(indexed_spec, parents, inherited_columns)

    elements = F.posexplode(json_values.elements(json_values.parse(column(name)), path))
    df = parents.rows.select(
        *map(column, inherited_columns), elements.alias("_place", "_element")
    )
    df = df.withColumn("_element", json_values.members(F.col("_element")))
    typed_df = df.select(
        "*", *project_columns(F.col("_element"), child_spec.columns)
    ).drop("_element")
    return Table(spec, typed_df.toDF(*spec.names))


def resolve_child_table(
    parents: Table,
    child_spec: TableSpec,
    resolver: Callable[..., Iterable[Mapping[str, Any]]],
    input_columns: Sequence[str],
    inherit: Sequence[str] = (),
) -> Table:
    """Build a child table from the rows `resolver` yields for each parent's `input_columns`.

    The parent's `inherit` columns are prepended, and its row id becomes the child's parent id.
    """
    parents.spec.require(*input_columns)
    inherited_columns = _get_inherited_columns(parents, inherit)
    child_type = pa.struct(ddl_to_arrow_schema(child_spec.ddl))
    spec = _build_child_spec(child_spec, parents, inherited_columns)
    names = spec.names
    num_inherited = len(inherited_columns)

    def resolve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arguments = zip(
                *(values.to_pylist() for values in batch.columns[num_inherited:])
            )
            children = (
                (i, row) for i, args in enumerate(arguments) for row in resolver(*args)
            )
            while child_batch := list(islice(children, CHILD_BATCH_ROWS)):
                parent_indices, rows = zip(*child_batch)
                inherited = [
                    values.take(pa.array(parent_indices))
                    for values in batch.columns[:num_inherited]
                ]
                yield pa.record_batch(
                    [*inherited, *pa.array(rows, child_type).flatten()], names
                )

    projection = [
        column(name).alias(f"_{i}")
        for i, name in enumerate([*inherited_columns, *input_columns])
    ]
    return Table(
        spec, parents.rows.select(projection).mapInArrow(resolve_batches, spec.ddl)
    )


def join_children_to_parents(parents: Table, children: Table, on: str) -> Table:
    """Inner join children to parents on the join key `on`, dropping unmatched children.

    The parent's row id becomes the child's parent id, and its key is prepended to the child's key.
    """
    inherited_keys = [name for name in parents.spec.key if name not in children.spec]
    parent_lookup = parents.select(ROW_ID, *inherited_keys, on).rename(
        {ROW_ID: PARENT_ID}
    )
    spec = replace(
        children.spec,
        columns=[*parent_lookup.spec.columns[:-1], *children.spec.columns],
        key=dict.fromkeys(
            [*parents.spec.key, *(k for k in children.spec.key if k != on)]
        ),
        parent=parents.name,
    )
    joined_df = join_lookup(children.rows, parent_lookup.rows, [on], "inner")
    # Repartition to avoid skew: otherwise a later merge handles a hot parent in a single task.
    return Table(spec, joined_df.repartition(*map(column, spec.key))).select(
        *spec.names
    )


def _get_inherited_columns(
    parents: Table, inherit: Sequence[str]
) -> dict[str, ColumnSpec]:
    """Map each inherited parent column to its column spec in the child table."""
    columns = {name: ColumnSpec(name, parents.spec[name].data_type) for name in inherit}
    if ROW_ID in parents.spec:
        columns[ROW_ID] = ColumnSpec(PARENT_ID, "uuid")
    return columns


def _build_child_spec(
    child_spec: TableSpec, parents: Table, inherited_columns: Mapping[str, ColumnSpec]
) -> TableSpec:
    return replace(
        child_spec,
        columns=[*inherited_columns.values(), *child_spec.columns],
        parent=parents.name,
    )
