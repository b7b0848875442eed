"""Add lineage columns (source name, sync time, sync group) and row IDs to tables."""

from collections.abc import Iterable
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from instep.frames import column, create_metadata_df, stage
from instep.functions.identifiers import content_uuid
from instep.functions.templates import render
from instep.model import (
    ROW_ID,
    SOURCE_NAME,
    SYNC_GROUP,
    SYNC_ID,
    SYNC_TIME,
    ColumnSpec,
    Table,
)


@dataclass(frozen=True)
class SyncRun:
    """A single sync of one source. All of its rows use the run's start time as their sync time."""

    source_name: str
    sync_time: datetime = field(default_factory=lambda: datetime.now(UTC))

    def covering(self, spark: SparkSession, table_names: Iterable[str]) -> DataFrame:
        """Return one row per `table_name` with this run's source name and sync time."""
        rows = [(self.source_name, self.sync_time, name) for name in table_names]
        schema = f"{SOURCE_NAME} string, {SYNC_TIME} timestamp, table_name string"
        return create_metadata_df(spark, rows, schema)


def stamp(
    table: Table, run: SyncRun, overwrite: bool = False, not_null: bool = False
) -> Table:
    """Prepend sync time and source name columns, keeping existing ones unless `overwrite`."""
    lineage_columns = [
        (ColumnSpec(SOURCE_NAME, not_null=not_null), run.source_name),
        (ColumnSpec(SYNC_TIME, "timestamp", not_null=not_null), run.sync_time),
    ]
    for spec, value in lineage_columns:
        if overwrite or spec.name not in table.spec:
            table = _prepend_or_replace_column(table, spec, F.lit(value))
    return table


def with_sync_group(table: Table, template: str, sync_id: str) -> Table:
    """Add a sync group column identifying the snapshot, e.g. `daily-{{YEAR}}-{{MONTH}}-{{DAY}}`.

    The template supports YEAR, MONTH, DAY, HOUR and MINUTE of the sync time, plus SYNC_ID, which
    is read from the table's sync ID column if present. The sync group is added to the primary key,
    if any, so an upsert keeps one copy of each row per snapshot. It is also a partition column, so
    writing a new snapshot does not rewrite the files of other snapshots.
    """
    sync_id_col = F.col(SYNC_ID) if SYNC_ID in table.spec else F.lit(sync_id)
    sync_group = render(template, F.col(SYNC_TIME), {"SYNC_ID": sync_id_col})
    key = dict.fromkeys([SYNC_GROUP, *table.spec.key]) if table.spec.key else ()
    table = Table(table.spec.without_constraints(), table.rows)
    partition_columns = dict.fromkeys([SYNC_GROUP, *table.spec.partition_by])
    return _prepend_or_replace_column(
        table, ColumnSpec(SYNC_GROUP), sync_group
    ).declare(key=key, partition_by=partition_columns)


def with_content_id(table: Table, column_name: str = ROW_ID) -> Table:
    """Add a deterministic ID by hashing the primary key, or the whole row if there is no key.

    Sync time and source name are excluded from the row hash because they vary between runs.
    """
    content_columns = [
        c for c in table.spec.names if c not in (column_name, SYNC_TIME, SOURCE_NAME)
    ]
    content_id = content_uuid(*map(column, table.spec.key or content_columns))
    return table.with_column(ColumnSpec(column_name, "uuid", not_null=True), content_id)


def with_random_id(table: Table, column_name: str = ROW_ID) -> Table:
    """Add a random UUID to every row, including duplicates.

    The result is materialized immediately. Otherwise each consumer and each task retry would
    generate different IDs, breaking references from child tables.
    """
    table = table.with_column(ColumnSpec(column_name, "uuid", not_null=True), F.uuid())
    return table.with_rows(stage(table.rows))


def use_row_id_as_key(table: Table) -> Table:
    """Use the row ID as the sole primary key, so changing the declared key needs no rebuild."""
    return Table(table.spec.without_constraints(), table.rows).declare(key=[ROW_ID])


def _prepend_or_replace_column(table: Table, spec: ColumnSpec, value: Column) -> Table:
    """Prepend a column, or replace it in place if it already exists."""
    updated_table = table.with_column(spec, value)
    return (
        updated_table
        if spec.name in table.spec
        else updated_table.select(spec.name, *table.spec.names)
    )
