"""Flatten the declared top-level keys of JSON columns into typed columns."""

from collections.abc import Collection, Mapping
from dataclasses import replace
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from instep.frames import column, with_columns_evaluated_once
from instep.functions import json_values
from instep.functions.text import snake_case_key, snake_case_name
from instep.functions.times import parse_timestamp
from instep.model import ColumnSpec, Table, TableSpec
from instep.operators.columns import parse_column_targets

TypeSchemas = Mapping[str, Mapping[str, Any]]

_COLUMN_TYPES = ("bool", "utf8", "int64", "float64", "json", "timestamp", "uuid")
_OPAQUE_TYPES = ("any", "binary")

# In a type schema, this placeholder key denotes a map whose actual keys are unknown.
_MAP_KEY_TYPE = "utf8"


def flatten_json(
    table: Table, type_schemas: TypeSchemas | None = None, list_defects: bool = False
) -> Table:
    """Append a `<column>__<key>` column for each declared key, keeping the original JSON column.

    A type schema maps a JSON column's keys to their types. It comes from `type_schemas` or from
    the column's spec and is never inferred from data. Missing keys and type mismatches yield null.
    A row's keys are converted to snake case first if that matches more declared keys.

    With `list_defects`, an extra `_<column>_defect` column reports why a document failed to parse.
    """
    for name, schema in sorted(_resolve_type_schemas(table.spec, type_schemas).items()):
        types = {key: _resolve_column_type(key, schema[key]) for key in sorted(schema)}
        types.pop(_MAP_KEY_TYPE, None)
        if types:
            table = _flatten_column(table, name, types, list_defects)
    return table


def _resolve_type_schemas(
    spec: TableSpec, type_schemas: TypeSchemas | None
) -> TypeSchemas:
    declared_schemas = {c.name: c.members for c in spec.columns} | dict(
        type_schemas or {}
    )
    schemas = {
        name: schema
        for name, schema in declared_schemas.items()
        if name in spec and isinstance(schema, Mapping)
    }
    if non_json_columns := [name for name in schemas if spec[name].data_type != "json"]:
        raise ValueError(f"cannot flatten {', '.join(non_json_columns)}: not JSON")
    return schemas


def _resolve_column_type(key: str, declared_type: Any) -> str:
    if not isinstance(declared_type, str) or declared_type in _OPAQUE_TYPES:
        return "json"
    if declared_type not in _COLUMN_TYPES:
        raise ValueError(f"key {key} has the unknown type {declared_type!r}")
    return declared_type


def _flatten_column(
    table: Table, name: str, types: Mapping[str, str], list_defects: bool
) -> Table:
    spec = _build_flattened_spec(table.spec, name, types)
    output_names = dict(zip(types, spec.names[-len(types) :], strict=True))
    document = column(name)
    df = _with_normalised_keys(
        with_columns_evaluated_once(
            table.rows, _members=json_values.parse_object(document)
        ),
        types,
    )

    def read_field(key: str) -> Column:
        if types[key] == "int64":
            return json_values.truncated(_get_field_value(key))
        return json_values.read(
            _get_field_value(key), (), "utf8" if key in timestamp_keys else types[key]
        )

    timestamp_keys = [key for key in types if types[key] == "timestamp"]
    flattened = Table(spec, df).with_values(
        {output_names[key]: read_field(key) for key in types}
    )
    flattened = flattened.with_values(
        {
            output_names[key]: parse_timestamp(column(output_names[key]))
            for key in timestamp_keys
        }
    )
    if list_defects:
        reason = F.when(json_values.is_json(document), "no JSON object").otherwise(
            "invalid JSON"
        )
        parse_error = F.when(document.isNotNull() & F.isnull("_members"), reason)
        flattened = flattened.with_column(ColumnSpec(f"_{name}_defect"), parse_error)
    return flattened.select(*flattened.spec.names)


def _build_flattened_spec(
    spec: TableSpec, name: str, types: Mapping[str, str]
) -> TableSpec:
    """Add a column per key, marking it sensitive if it is extracted from sensitive data."""
    sensitive_columns, sensitive_paths = parse_column_targets(spec, spec.sensitive)
    for key, data_type in types.items():
        new_name = f"{name}__{snake_case_name(key)}"
        while new_name in spec:
            new_name += "_"
        is_sensitive = name in sensitive_columns or any(
            path[0] == key for path in sensitive_paths.get(name, [])
        )
        spec = replace(
            spec,
            columns=[*spec.columns, ColumnSpec(new_name, data_type)],
            sensitive=[*spec.sensitive, new_name] if is_sensitive else spec.sensitive,
        )
    return spec


def _with_normalised_keys(df: DataFrame, declared_keys: Collection[str]) -> DataFrame:
    """Add `_keys`, the keys of `_members`, in snake case if that matches more declared keys."""
    raw_keys = F.map_keys("_members")

    def count_matches(keys: Column) -> Column:
        return F.size(F.array_intersect(F.lit(list(declared_keys)), keys))

    def select_best_keys(snake_keys: Column) -> Column:
        return F.when(
            count_matches(snake_keys) > count_matches(raw_keys), snake_keys
        ).otherwise(raw_keys)

    best_keys = F.transform(
        F.array(F.transform(raw_keys, snake_case_key)), select_best_keys
    )[0]
    keys = F.when(count_matches(raw_keys) == len(declared_keys), raw_keys).otherwise(
        best_keys
    )
    return with_columns_evaluated_once(df, _keys=keys)


def _get_field_value(key: str) -> Column:
    """Return the value for a key in `_keys`. If normalized keys collide, use the last one."""
    reverse_index = F.nullifzero(F.array_position(F.reverse("_keys"), key)).cast("int")
    return F.element_at(F.map_values("_members"), -reverse_index)
