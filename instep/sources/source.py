"""The source interface for syncs, and a basic implementation backed by existing tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Protocol, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from instep.frames import column
from instep.model import SOURCE_NAME, SYNC_TIME, Table, TableSpec
from instep.operators.lineage import SyncRun, stamp


@dataclass(frozen=True)
class ExtractResult:
    """The data extracted by one or more runs of a source.

    Attributes:
        tables: the rows of each requested table, with sync metadata.
        completed: the sync metadata and `table_name` of each table that a run fully extracted.
            Only these can make stored rows stale. With a `scope`, an entry covers only that
            listing of the table.
        reports: keyed tables describing the runs, such as quarantined rows and errors. Transform
            steps do not apply to these, so a destination that redacts any data fully masks their
            sensitive columns. If they have a `table_name`, masking covers only the affected tables.
        figures: per-table metrics for the run summary, if the source has more than row counts.
        never_null: columns that the source has already checked for nulls.
        is_staged: whether rereading the tables is cheap and returns the same rows.
        deletes: predicate deletes, with `table_name`, sync metadata, `seq` and `where_groups`.
        undecoded: the raw JSON column, if any, that holds each row's values for those predicates.
        shard: the number of the extracted shard and the total shard count.
        commit: a callback to run after all destinations are written, e.g. to save a cursor.
        newest: optional versions of the same tables for merging, which may omit superseded rows.
    """

    tables: Sequence[Table]
    completed: DataFrame | None = None
    reports: Sequence[Table] = ()
    figures: DataFrame | None = None
    never_null: frozenset[str] = frozenset()
    is_staged: bool = False
    deletes: DataFrame | None = None
    undecoded: str | None = None
    shard: tuple[int, int] | None = None
    commit: Callable[[], None] | None = None
    newest: Sequence[Table] = ()


class Source(Protocol):
    """A data source that declares its tables without reading them and extracts them on request."""

    @property
    def specs(self) -> Sequence[TableSpec]:
        """The specs of all tables the source provides, including lineage columns."""

    def extract(self, table_names: Sequence[str]) -> ExtractResult:
        """Extract the named tables without reading any others."""


@dataclass(frozen=True)
class TableSource:
    """A source backed by existing tables that already have sync metadata.

    Attributes:
        completed_runs: the sync metadata of the runs that fully extracted all of these tables.
        never_null: columns that do not need null checks.
        client_column: the column used as the shard key.
    """

    tables: Sequence[Table]
    completed_runs: DataFrame | None = None
    never_null: Sequence[str] = ()
    client_column: str | None = None

    @classmethod
    def of_run(
        cls, run: SyncRun, tables: Sequence[Table], client_column: str | None = None
    ) -> Self:
        """Add sync metadata to the tables and treat them as the full snapshot of a completed run."""
        completed_df = run.covering(tables[0].rows.sparkSession, [tables[0].name])
        stamped_tables = [stamp(table, run, overwrite=True) for table in tables]
        return cls(
            stamped_tables, completed_df, [SOURCE_NAME, SYNC_TIME], client_column
        )

    @property
    def specs(self) -> list[TableSpec]:
        return [table.spec for table in self.tables]

    def extract(self, table_names: Sequence[str]) -> ExtractResult:
        completed_df = self.completed_runs
        if completed_df is not None:
            table_name = F.explode(F.lit(list(table_names))).alias("table_name")
            completed_df = completed_df.select(SOURCE_NAME, SYNC_TIME, table_name)
        tables = [table for table in self.tables if table.name in table_names]
        return ExtractResult(
            tables, completed_df, never_null=frozenset(self.never_null)
        )

    def only_clients(self, predicate: Callable[[Column], Column]) -> Self:
        if self.client_column is None:
            raise ValueError("these tables name no client column")
        client_filter = predicate(column(self.client_column))
        return replace(
            self, tables=[table.where(client_filter) for table in self.tables]
        )
