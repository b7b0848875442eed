"""Shard a source by client so that each shard can be synced independently."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from instep.model import SOURCE_NAME, SYNC_TIME, TableSpec
from instep.sources.source import ExtractResult, Source


class ShardableSource(Source, Protocol):
    """A source that reads each of its clients separately."""

    def only_clients(self, predicate: Callable[[Column], Column]) -> Source:
        """Return a source that reads only the clients whose ID matches the predicate."""


@dataclass(frozen=True)
class Shard:
    """One of `total` shards of a source, numbered from 1.

    Each shard syncs under its own source name, so it deletes only its own stale rows.
    """

    number: int
    total: int

    def __post_init__(self) -> None:
        if not 1 <= self.number <= self.total:
            raise ValueError(f"shard {self.number} is not one of 1 to {self.total}")

    @property
    def suffix(self) -> str:
        return f"_{self.number}_{self.total}"

    def owns(self, client_id: Column) -> Column:
        """Check whether a client (e.g. an account) hashes to this shard. Stable across runs."""
        return F.pmod(F.xxhash64(client_id), F.lit(self.total)) == self.number - 1


@dataclass(frozen=True)
class ShardedSource:
    """A source restricted to one shard. Clients assigned to other shards are never read.

    Attributes:
        delay: the shard's start offset relative to its run, added to the sync time.
    """

    source: ShardableSource
    shard: Shard
    delay: timedelta = timedelta(0)

    @property
    def specs(self) -> Sequence[TableSpec]:
        return self.source.specs

    def extract(self, table_names: Sequence[str]) -> ExtractResult:
        result = self.source.only_clients(self.shard.owns).extract(table_names)
        return replace(
            result,
            tables=[
                table.with_rows(self._restamped(table.rows)) for table in result.tables
            ],
            completed=self._restamped(result.completed),
            figures=self._restamped(result.figures),
            deletes=self._restamped(result.deletes),
            shard=(self.shard.number, self.shard.total),
        )

    def _restamped(self, df: DataFrame | None) -> DataFrame | None:
        if df is None:
            return None
        delay_micros = self.delay // timedelta(microseconds=1)
        return df.withColumns(
            {
                SOURCE_NAME: F.concat(SOURCE_NAME, F.lit(self.shard.suffix)),
                SYNC_TIME: F.timestamp_micros(F.unix_micros(SYNC_TIME) + delay_micros),
            }
        )
