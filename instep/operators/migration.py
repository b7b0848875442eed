"""Plan schema migrations and detect changes that require recreating a table."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from enum import StrEnum

from instep.model import ROW_ID, TableSpec


class MigrationAction(StrEnum):
    """The action a migration applies to a table. Only RECREATE causes data loss."""

    CREATE = "create"
    NONE = "none"
    ALTER = "alter"
    RECREATE = "recreate"


class UnsafeMigrationError(Exception):
    """Raised when a new schema is incompatible with stored data and the migration is not forced."""


@dataclass(frozen=True)
class MigrationPlan:
    """A table's migration action, resulting spec and any unsafe changes that require a rebuild."""

    action: MigrationAction
    spec: TableSpec
    hazards: tuple[str, ...] = ()


def plan_migration(stored_spec: TableSpec | None, new_spec: TableSpec) -> MigrationPlan:
    """Compare the stored schema with a new one and return a migration plan.

    Adding or removing a nullable column is safe; a removed column stays in the table with its
    data. Dropping a unique constraint and switching the primary key to the row ID are also safe.
    Any other change to a data type, not-null constraint or primary key requires a rebuild.
    """
    if stored_spec is None:
        return MigrationPlan(MigrationAction.CREATE, new_spec)
    if unsafe_changes := tuple(_find_unsafe_changes(stored_spec, new_spec)):
        return MigrationPlan(MigrationAction.RECREATE, new_spec, unsafe_changes)
    removed_columns = [
        column for column in stored_spec.columns if column.name not in new_spec
    ]
    retired_columns = [
        replace(column, unique=False, retired=True) for column in removed_columns
    ]
    migrated_spec = replace(new_spec, columns=[*new_spec.columns, *retired_columns])
    is_altered = (
        set(new_spec.names) != {c.name for c in stored_spec.columns if not c.retired}
        or _is_key_changed_to_row_id(stored_spec, new_spec)
        or any(
            c.unique and not migrated_spec[c.name].unique for c in stored_spec.columns
        )
    )
    return MigrationPlan(
        MigrationAction.ALTER if is_altered else MigrationAction.NONE, migrated_spec
    )


def validate_migrations(migrations: Iterable[MigrationPlan]) -> None:
    """Raise a single error listing the unsafe changes across all tables, if there are any."""
    errors = [
        f"{plan.spec.name}: {change}" for plan in migrations for change in plan.hazards
    ]
    if errors:
        raise UnsafeMigrationError(
            "these changes need a forced migration: " + "; ".join(errors)
        )


def _is_key_changed_to_row_id(stored_spec: TableSpec, new_spec: TableSpec) -> bool:
    return (
        new_spec.key == (ROW_ID,)
        and stored_spec.key not in ((), new_spec.key)
        and ROW_ID in stored_spec
    )


def _find_unsafe_changes(stored_spec: TableSpec, new_spec: TableSpec) -> Iterator[str]:
    for spec, other_spec, change_type in (
        (new_spec, stored_spec, "added"),
        (stored_spec, new_spec, "removed"),
    ):
        for column in spec.columns:
            if column.name not in other_spec and (
                column.not_null or column.name in spec.key
            ):
                yield f"required column {column.name} is {change_type}"

    rekeyed_columns = (
        {*stored_spec.key, ROW_ID}
        if _is_key_changed_to_row_id(stored_spec, new_spec)
        else set()
    )
    for name in filter(new_spec.__contains__, stored_spec.names):
        stored_column = stored_spec[name]
        new_column = new_spec[name]
        if stored_column.data_type != new_column.data_type:
            yield f"column {name} changes from {stored_column.data_type} to {new_column.data_type}"
        if (
            name not in rekeyed_columns
            and stored_column.not_null != new_column.not_null
        ):
            yield f"column {name} changes its not-null rule"
        if name not in rekeyed_columns and (name in stored_spec.key) != (
            name in new_spec.key
        ):
            yield f"column {name} enters or leaves the key"

    if stored_spec.partition_by != new_spec.partition_by:
        yield "the partition columns change"
