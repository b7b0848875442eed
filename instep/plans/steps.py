"""Ordered transform steps, each applied to the tables that match its globs."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import Any

from instep.functions.text import matches_glob
from instep.model import Table
from instep.operators import casing, cleaning, columns, flatten, masking

# Transforms that can be referenced by `kind` in settings.
TRANSFORMS_BY_KIND = {
    "remove_columns": columns.remove_columns,
    "add_column": columns.add_column,
    "add_current_timestamp_column": columns.add_current_timestamp_column,
    "add_primary_keys": columns.add_primary_keys,
    "rename_column": columns.rename_column,
    "change_table_names": columns.change_table_name,
    "drop_rows": columns.drop_rows,
    "obfuscate_columns": masking.obfuscate_columns,
    "obfuscate_members": masking.obfuscate_members,
    "obfuscate_sensitive_columns": masking.obfuscate_sensitive_columns,
    "uppercase": casing.uppercase,
    "lowercase": casing.lowercase,
    "flatten_json": flatten.flatten_json,
    "sanitize_json_keys": cleaning.sanitize_json_keys,
    "strip_nul": cleaning.strip_nul,
}


class Step:
    """A table transform with its bound arguments and table name filters."""

    def __init__(
        self,
        transform: Callable[..., Table],
        *args: Any,
        tables: Sequence[str] = ("*",),
        skip_tables: Sequence[str] = (),
        **kwargs: Any,
    ) -> None:
        self._transform = transform
        self._args = args
        self._kwargs = kwargs
        self._tables, self._skipped = tables, skip_tables

    def __call__(self, table: Table) -> Table:
        """Transform the table if its current name matches; otherwise return it unchanged."""
        if matches_glob(table.name, self._skipped) or not matches_glob(
            table.name, self._tables
        ):
            return table
        return self._transform(table, *self._args, **self._kwargs)


def apply_steps(table: Table, steps: Iterable[Step]) -> Table:
    """Apply steps in order. This only builds a plan, so invalid steps fail before data is read."""
    for step in steps:
        was_masked = table.spec.concealed
        table = step(table)
        table = table.declare(concealed=True) if was_masked else table
    return table


def build_steps_from_settings(settings: Iterable[Mapping[str, Any]]) -> list[Step]:
    """Build steps from entries like `{"kind": "lowercase", "columns": ["email"]}`."""

    def build_step(kind: str, **kwargs: Any) -> Step:
        if kind not in TRANSFORMS_BY_KIND:
            raise ValueError(
                f"unknown kind of step {kind!r}; choose from {', '.join(TRANSFORMS_BY_KIND)}"
            )
        return Step(TRANSFORMS_BY_KIND[kind], **kwargs)

    return [build_step(**entry) for entry in settings]
