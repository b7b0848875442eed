"""Protocols that sync destinations must implement."""

from collections.abc import Sequence
from typing import Protocol, runtime_checkable

from pyspark.sql import DataFrame

from instep.model import Table, TableSpec
from instep.operators.migration import MigrationAction


class AppendOnlyStore(Protocol):
    """A destination that only supports appends."""

    def check(self, specs: Sequence[TableSpec]) -> None:
        """Raise if any of these tables cannot be written."""

    def append(self, table: Table) -> None:
        """Append all rows."""


@runtime_checkable
class KeyedStore(Protocol):
    """A destination that tracks table schemas and supports appends, upserts and deletes."""

    enforces_not_null: bool

    def migrate(
        self, specs: Sequence[TableSpec], forced: bool = False
    ) -> dict[str, MigrationAction]:
        """Migrate tables to the given schemas, or raise before altering any of them."""

    def stored_rows(self, spec: TableSpec) -> DataFrame:
        """Read a table's declared columns, or return an empty DataFrame if it does not exist."""

    def append(self, table: Table) -> None:
        """Append all rows without modifying existing ones."""

    def upsert(
        self,
        table: Table,
        order_by: Sequence[str] = (),
        cutoffs: DataFrame | None = None,
    ) -> None:
        """Upsert rows by key, then delete rows older than their source's entry in `cutoffs`."""

    def delete_rows(self, to_delete: Table) -> None:
        """Delete stored rows that match a row in `to_delete` on all of its columns."""


Store = AppendOnlyStore | KeyedStore
