"""Keyed, copy-on-write tables in plain Parquet.

A Spark job cannot safely overwrite its own input, so modified parts of a table are written to new
folders and the table's manifest is committed only after that write succeeds. Unmodified parts are
not rewritten, and a job that fails midway leaves the table unchanged. Writes use optimistic
concurrency: if another job commits first, the write is retried against that job's result.
"""

from collections.abc import Callable, Sequence
from contextlib import suppress
from functools import wraps
from typing import Any
from urllib.parse import unquote_plus

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from instep.datatypes import quote
from instep.filesystem import HadoopDirectory, VersionedState, escape_folder_name
from instep.frames import column, union_all
from instep.functions.identifiers import content_uuid
from instep.model import Table, TableSpec
from instep.operators.deletes import PredicateGroup, matches
from instep.operators.merge import DELETED, mark_not_deleted, upsert_with_tombstones
from instep.operators.migration import (
    MigrationAction,
    plan_migration,
    validate_migrations,
)
from instep.operators.retention import nullify_stale_columns, mark_stale
from instep.session import map_concurrently
from instep.sinks.parts import KEYLESS_ID, RowMarker, StoredTable

DEFAULT_BUCKET_BYTES = 256 << 20
MAX_WRITE_ATTEMPTS = 10


def _retry_on_conflict(write: Callable[..., Any]) -> Callable[..., Any]:
    @wraps(write)
    def wrapper(*args: Any, **kwargs: Any) -> Any:
        for _ in range(MAX_WRITE_ATTEMPTS - 1):
            with suppress(FileExistsError):
                return write(*args, **kwargs)
        return write(*args, **kwargs)

    return wrapper


def _make_stale_marker(cutoffs: DataFrame) -> RowMarker:
    return lambda df: mark_stale(df, cutoffs, DELETED)


def _with_keyless_id(table: Table) -> DataFrame:
    """Add a content-based surrogate key to null-key rows, so that a merge keeps each distinct row."""
    has_null_key = F.expr(
        " OR ".join(f"{quote(name)} IS NULL" for name in table.spec.key)
    )
    content_id = content_uuid(*map(column, table.spec.names))
    return table.rows.withColumn(KEYLESS_ID, F.when(has_null_key, content_id))


class Warehouse:
    """A collection of Parquet tables under one root folder.

    A new keyed table starts with `buckets` buckets per partition, and a bucket is split when it
    exceeds `bucket_bytes`. Starting with enough buckets avoids that rewrite on a large initial load.
    """

    enforces_not_null = False

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        buckets: int = 1,
        bucket_bytes: int = DEFAULT_BUCKET_BYTES,
    ) -> None:
        self.spark = spark
        self.folder = HadoopDirectory(spark, root)
        self._bucketing = buckets, bucket_bytes

    def names(self) -> list[str]:
        return [unquote_plus(name) for name in self.folder.names("tables")]

    def spec(self, name: str) -> TableSpec | None:
        """Return a table's stored spec, or None if the table does not exist."""
        return self._open(name).spec

    def table(self, name: str) -> Table:
        """Return a snapshot of a table. Later writes do not affect the returned rows."""
        stored = self._open_existing(name)
        return Table(stored.spec, stored.rows())

    def read(self, name: str) -> DataFrame:
        return self.table(name).rows

    def stored_rows(self, spec: TableSpec) -> DataFrame:
        """Read a table's declared columns, or return an empty DataFrame if it does not exist."""
        stored = self._open(spec.name)
        stored.spec = stored.spec or spec
        return stored.rows().selectExpr(*map(quote, spec.names))

    def read_all(self, names: Sequence[str], columns: Sequence[str]) -> DataFrame:
        """Union `columns` across tables, adding `table_name` and filling missing columns with null."""

        def read_with_table_name(name: str) -> DataFrame:
            table = self.table(name)
            df = table.rows.selectExpr(*(quote(c) for c in columns if c in table.spec))
            return df.withColumn("table_name", F.lit(name))

        union_df = union_all(map_concurrently(self.spark, read_with_table_name, names))
        missing_cols = [name for name in columns if name not in union_df.columns]
        return union_df.withColumns(
            dict.fromkeys(missing_cols, F.lit(None).cast("string"))
        )

    @_retry_on_conflict
    def migrate(
        self, specs: Sequence[TableSpec], forced: bool = False
    ) -> dict[str, MigrationAction]:
        """Migrate tables to new schemas without loading or rewriting any data.

        An unsafe change raises before any table is altered. If `forced`, tables with unsafe
        changes are recreated empty, and the others keep their rows.
        """
        tables = map_concurrently(self.spark, self._open, [spec.name for spec in specs])
        plans = {
            t: plan_migration(t.spec, spec)
            for t, spec in zip(tables, specs, strict=True)
        }
        if not forced:
            validate_migrations(plans.values())
        for stored, plan in plans.items():
            if plan.action is MigrationAction.RECREATE:
                stored.parts = {}
            stored.adopt(plan.spec)
        map_concurrently(self.spark, StoredTable.publish, tables)
        return {plan.spec.name: plan.action for plan in plans.values()}

    def replace(self, table: Table) -> None:
        """Overwrite the whole table. The new rows may be derived from the existing ones."""
        stored = self._open(table.name)
        stored.spec = table.spec
        stored.rewrite(stored.parts, mark_not_deleted(table.rows))

    @_retry_on_conflict
    def append(self, table: Table) -> None:
        """Append all rows without reading or rewriting existing ones."""
        stored = self._open_for(table.spec.without_constraints())
        stored.rewrite((), mark_not_deleted(table.rows))

    @_retry_on_conflict
    def upsert(
        self,
        table: Table,
        order_by: Sequence[str] = (),
        cutoffs: DataFrame | None = None,
        on_keyless: Callable[[Table], None] | None = None,
    ) -> None:
        """Upsert rows by key and delete stale rows in one write. Append if the table has no key.

        Args:
            order_by: tiebreaker columns for rows in the batch with the same key and version.
            cutoffs: the watermarks of each source's latest completed sync of this table.
            on_keyless: callback for the distinct rows with a null in their key, which are excluded
                from the table. They are quarantined in the same write, avoiding a second scan.
        """
        key, version = table.spec.key, table.spec.version
        batch_df = incoming_df = table.rows
        if on_keyless:
            if not key or cutoffs is not None:
                raise ValueError(
                    "setting keyless rows aside needs a key, and no cutoffs"
                )
            batch_df = _with_keyless_id(table)
            key = [*key, KEYLESS_ID]
            incoming_df = batch_df.where(F.isnull(KEYLESS_ID))
        if not key and cutoffs is None:
            self.append(table)
            return
        stored = self._open_for(table.spec)
        mark_deleted = None if cutoffs is None else _make_stale_marker(cutoffs)
        if (
            folders := stored.touched(incoming_df, mark_deleted)
        ) is None and not on_keyless:
            stored.publish()
            return
        folders = folders or []
        existing_df = stored.rows_and_tombstones(folders)
        if folders and cutoffs is not None:
            # Stale rows will be replaced or deleted, so null their values before the merge. In a
            # full re-sync all of the source's stored rows are stale, so this halves the shuffle.
            value_cols = set(table.rows.columns) - {*key, *version, *cutoffs.columns}
            existing_df = nullify_stale_columns(existing_df, cutoffs, value_cols)
        merged_df = upsert_with_tombstones(
            existing_df, batch_df, key, version, order_by, cutoffs
        )
        stored.rewrite(folders, merged_df)
        if on_keyless:
            on_keyless(table.with_rows(stored.keyless_rows()).select(*table.spec.names))

    def delete_stale(self, name: str, cutoffs: DataFrame) -> None:
        """Delete rows older than their source's latest completed sync."""
        self._delete(name, _make_stale_marker(cutoffs))

    def delete_records(self, name: str, groups: Sequence[PredicateGroup]) -> None:
        """Delete rows that match all predicate groups."""
        self._open_existing(name).spec.require(
            *(c for group in groups for c, _ in group.terms)
        )
        self._delete(name, lambda df: df.withColumn(DELETED, matches(groups)))

    def delete_rows(self, to_delete: Table) -> None:
        """Delete stored rows that match a row in `to_delete` on all of its columns."""
        deletes_df = to_delete.rows.distinct().withColumn(DELETED, F.lit(True))

        def mark_deleted(df: DataFrame) -> DataFrame:
            joined_df = df.join(deletes_df, to_delete.spec.names, "left")
            return joined_df.withColumn(DELETED, F.isnotnull(DELETED))

        self._delete(to_delete.name, mark_deleted)

    @_retry_on_conflict
    def forget_deleted(self, name: str) -> None:
        """Drop a table's tombstones. Only safe once data from older runs can no longer arrive."""
        stored = self._open_existing(name)
        stored.forget_deleted()
        stored.publish()

    def folders(self, name: str) -> list[str]:
        """List a table's current data folders, which any Parquet reader can read."""
        stored = self._open(name)
        return sorted(map(stored.uri, stored.live))

    def unused_folders(self, name: str) -> list[str]:
        """List a table's unreferenced folders. They are retained, as active readers may need them."""
        stored = self._open(name)
        return [
            stored.uri(f) for f in stored.written_folders() if f not in stored.parts
        ]

    def state(self, name: str) -> VersionedState:
        """Open a small persisted state value, such as a cursor."""
        return VersionedState(self.folder, f"state/{escape_folder_name(name)}")

    @_retry_on_conflict
    def _delete(self, name: str, mark_deleted: RowMarker) -> None:
        stored = self._open_existing(name)
        if folders := stored.touched(None, mark_deleted):
            stored.rewrite(
                folders, mark_deleted(stored.rows_and_tombstones(folders).drop(DELETED))
            )

    def _open(self, name: str) -> StoredTable:
        return StoredTable(
            self.spark,
            self.folder,
            f"tables/{escape_folder_name(name)}",
            *self._bucketing,
        )

    def _open_existing(self, name: str) -> StoredTable:
        stored = self._open(name)
        if stored.spec is None:
            raise LookupError(f"no table {name} in {self.folder.uri}")
        return stored

    def _open_for(self, spec: TableSpec) -> StoredTable:
        """Open a table for writing. Any safe schema change is committed with the write."""
        stored = self._open(spec.name)
        migration = plan_migration(stored.spec, spec)
        validate_migrations([migration])
        stored.adopt(migration.spec)
        return stored
