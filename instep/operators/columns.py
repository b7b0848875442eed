"""Remove, add and rename columns, extend primary keys and drop rows."""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime

from pyspark.sql import functions as F

from instep.frames import column
from instep.functions import json_paths
from instep.functions.templates import render_partial, placeholders
from instep.functions.text_forms import format_as_text
from instep.model import ColumnSpec, Table, TableSpec


def parse_column_targets(
    spec: TableSpec, targets: Iterable[str]
) -> tuple[list[str], dict[str, list[json_paths.Path]]]:
    """Parse `column` and `column.path` targets into whole columns and JSON paths by column.

    Unknown columns are ignored, because one target list is usually shared by many tables. A whole
    column takes precedence over paths inside it.
    """
    targets = list(dict.fromkeys(targets))
    whole_columns = [target for target in targets if target in spec]
    paths_by_column = defaultdict(list)
    for target in targets:
        name, _, path = target.partition(".")
        if target in spec or name in whole_columns or name not in spec:
            continue
        if spec[name].data_type != "json":
            raise ValueError(
                f"{target}: column {name} of table {spec.name} is not JSON"
            )
        paths_by_column[name].append(json_paths.parse_path(path))
    return whole_columns, paths_by_column


def remove_columns(table: Table, columns: Sequence[str]) -> Table:
    """Remove whole columns, and keys or elements at paths inside JSON columns."""
    whole_columns, paths_by_column = parse_column_targets(table.spec, columns)
    table = table.select(
        *(name for name in table.spec.names if name not in whole_columns)
    )
    table = table.declare(concealed=True) if whole_columns or paths_by_column else table
    return table.with_values(
        {
            name: json_paths.remove_paths(column(name), paths)
            for name, paths in paths_by_column.items()
        }
    )


def add_column(table: Table, name: str, value: str) -> Table:
    """Append a constant string column."""
    if not value:
        raise ValueError(f"added column {name} needs a value")
    _validate_new_column_name(table.spec, name)
    return table.with_column(ColumnSpec(name, not_null=True), F.lit(value))


def add_current_timestamp_column(
    table: Table, name: str, now: datetime | None = None
) -> Table:
    """Append the processing time, captured once so that task retries write the same value."""
    _validate_new_column_name(table.spec, name)
    now = now or datetime.now(UTC)
    return table.with_column(ColumnSpec(name, "timestamp", not_null=True), F.lit(now))


def rename_column(table: Table, old: str, new: str) -> Table:
    """Rename a column, keeping its position and its key and sensitive flags. No-op if missing."""
    return table.rename({old: new})


def add_primary_keys(table: Table, columns: Sequence[str]) -> Table:
    """Add columns to the merge key so that rows differing in them do not overwrite each other.

    Unique constraints are dropped, since the same resource may now be stored several times.
    """
    key = dict.fromkeys([*table.spec.key, *columns])
    return Table(table.spec.without_constraints(), table.rows).declare(key=key)


def change_table_name(table: Table, template: str) -> Table:
    """Rename a table by a template such as `inv_{{TABLE}}`."""
    name = render_partial(template, {"TABLE": table.name, ".OldName": table.name})
    if not name or set(placeholders(template)) - {"TABLE", ".OldName"}:
        raise ValueError(f"cannot name a table by the template {template!r}")
    return table.declare(name=name)


def drop_rows(table: Table, columns: Sequence[str], value: str | None = None) -> Table:
    """Drop rows where any of `columns`, formatted as text, equals `value`. None matches nulls.

    Unknown columns are ignored; list columns are rejected.
    """
    for name in columns:
        if name in table.spec:
            text = format_as_text(table.spec[name])
            table = table.where(
                column(name).isNotNull() if value is None else ~text.eqNullSafe(value)
            )
    return table


def _validate_new_column_name(spec: TableSpec, name: str) -> None:
    if not name or name in spec:
        raise ValueError(f"cannot add a column named {name!r} to table {spec.name}")
