"""A sync destination: a store and its write configuration."""

from collections.abc import Sequence
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from instep.formats import JsonLines
from instep.model import SOURCE_NAME, SYNC_TIME, UNREADABLE_PAYLOAD, Table, TableSpec
from instep.operators.lineage import use_row_id_as_key, with_sync_group
from instep.operators.masking import obfuscate_columns
from instep.operators.migration import MigrationAction
from instep.plans.steps import Step, apply_steps
from instep.sinks.files import write_files
from instep.sinks.store import KeyedStore, Store


class WriteMode(StrEnum):
    """How a write treats the existing rows in a destination."""

    APPEND = "append"
    OVERWRITE = "overwrite"
    OVERWRITE_DELETE_STALE = "overwrite-delete-stale"


@dataclass(frozen=True)
class Destination:
    """The target store and write configuration for a sync.

    Attributes:
        write_mode: append every row; upsert by key; or upsert and then delete stale rows, meaning
            those missing from a later completed run of their source.
        steps: transforms, applied in order.
        row_id_key: whether to merge on the row id alone instead of the declared key.
        group_template: template for the sync group id. The store keeps one snapshot per group.
        forced_migration: whether to recreate a table, discarding its data, when a schema change
            is unsafe.
        summary: whether to write a summary of each run.
        log: the store for quarantined rows, errors and summaries. Defaults to `store`.
        name: the destination name recorded in summaries.
        summary_lines: a directory to which new summaries are also appended as JSON Lines.
        cascade_deletes: whether a source's deletes cascade to descendant rows.
        newest_only: whether only the latest version of each key is needed. This requires that the
            steps neither drop rows nor change a key or version. Destinations with this option can
            share a single deduplication pass.
    """

    store: Store
    write_mode: WriteMode = WriteMode.OVERWRITE_DELETE_STALE
    steps: Sequence[Step] = ()
    row_id_key: bool = False
    group_template: str | None = None
    forced_migration: bool = False
    summary: bool = False
    log: Store | None = None
    name: str = "default"
    summary_lines: str | None = None
    cascade_deletes: bool = False
    newest_only: bool = False

    def __post_init__(self) -> None:
        object.__setattr__(self, "write_mode", WriteMode(self.write_mode))
        if self.group_template and self.deletes_stale:
            raise ValueError(
                "deleting stale rows would remove the snapshots that a group keeps"
            )
        if self.newest_only and (
            self.appends or self.row_id_key or self.group_template
        ):
            raise ValueError(
                "only a merge by the declared key can do without older versions"
            )
        if not self.appends and not isinstance(self.store, KeyedStore):
            raise ValueError(
                f"{type(self.store).__name__} takes only the write mode append"
            )

    @property
    def appends(self) -> bool:
        return self.write_mode is WriteMode.APPEND

    @property
    def deletes_stale(self) -> bool:
        return self.write_mode is WriteMode.OVERWRITE_DELETE_STALE

    def shape(self, table: Table, sync_id: str) -> Table:
        """Apply this destination's key settings and transforms to an extracted table.

        If the source declares no version columns, rows are versioned by sync time, so a
        late-arriving older run cannot overwrite a newer one.
        """
        if not table.spec.version and SYNC_TIME in table.spec:
            table = table.declare(version=[SYNC_TIME])
        if self.row_id_key and not self.appends:
            table = use_row_id_as_key(table)
        if self.group_template:
            table = with_sync_group(table, self.group_template, sync_id)
        table = apply_steps(table, self.steps)
        return (
            obfuscate_columns(table, [UNREADABLE_PAYLOAD])
            if table.spec.concealed
            else table
        )

    def prepare(self, specs: Sequence[TableSpec]) -> dict[str, MigrationAction]:
        """Validate or migrate the store's schemas, raising if the tables are incompatible."""
        if not isinstance(self.store, KeyedStore):
            self.store.check(specs)
            return {spec.name: MigrationAction.NONE for spec in specs}
        if self.appends:
            specs = [spec.without_constraints() for spec in specs]
        return self.store.migrate(specs, self.forced_migration)

    def required(self, spec: TableSpec) -> list[str]:
        """Return the columns that the write mode or the store requires to be non-null."""
        required_columns = [] if self.appends else list(spec.key)
        if self.deletes_stale:
            required_columns += [SOURCE_NAME, SYNC_TIME]
        if isinstance(self.store, KeyedStore) and self.store.enforces_not_null:
            required_columns += [
                column.name for column in spec.columns if column.not_null
            ]
        return list(dict.fromkeys(required_columns))

    def write(self, table: Table, completed: DataFrame | None = None) -> None:
        """Write a table. `completed` has each source's latest sync per `table_name` and `scope`."""
        if self.appends:
            self.store.append(table)
        elif completed is None:
            self.store.upsert(table)
        else:
            table_syncs_df = completed.where(F.col("table_name") == table.name)
            scope_columns = (F.col("scope").alias(name) for name in table.spec.scope)
            self.store.upsert(
                table,
                cutoffs=table_syncs_df.select(SOURCE_NAME, SYNC_TIME, *scope_columns),
            )

    def write_report(self, report: Table) -> None:
        """Write a report, such as quarantined rows, whose schema evolves with its source table."""
        log_store = self.log or self.store
        if not isinstance(log_store, KeyedStore):
            log_store.append(report)
            return
        if self.forced_migration:
            log_store.migrate([report.spec], forced=True)
        log_store.upsert(report)

    def write_summaries(self, summaries: Table) -> None:
        """Write run summaries, also appending new ones to `summary_lines` if it is set."""
        if self.summary_lines:
            log_store = self.log or self.store
            new_summaries_df = summaries.rows
            if isinstance(log_store, KeyedStore):
                existing_df = log_store.stored_rows(summaries.spec)
                new_summaries_df = new_summaries_df.join(
                    existing_df, list(summaries.spec.key), "left_anti"
                )
            write_files(
                summaries.with_rows(new_summaries_df), self.summary_lines, JsonLines()
            )
        self.write_report(summaries)
