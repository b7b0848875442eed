"""Incremental sources that extract only the rows that are new since a saved cursor.

Cursors are kept in a separate state store and committed only after the rows have been written to
every destination. Delivery is therefore at-least-once: an interrupted sync refetches some rows
but loses none, and keyed destinations deduplicate them. Stale rows are never deleted from
incremental tables.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from instep.filesystem import VersionedState
from instep.frames import checkpoint, column, create_metadata_df
from instep.model import SOURCE_NAME, SYNC_TIME, ColumnSpec, Table, TableSpec
from instep.operators.lineage import SyncRun, stamp
from instep.operators.merge import latest
from instep.sinks.warehouse import Warehouse
from instep.sources.id_api import (
    ATTEMPT_SCHEMA,
    IdFetcher,
    IdRange,
    decode_loaded_records,
    scan_ids,
)
from instep.sources.source import ExtractResult

PROBES_PER_PASS = 256

# Takes one cursor per scope and returns the rows at or after it, or all rows if a scope has none.
IncrementalFetcher = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class IdCursorSource:
    """Source for an API with increasing ids, up to `last_id`. The cursor is the last processed id.

    Ids that fail permanently are reported in `<table>_failures`, and the cursor advances past them.

    Attributes:
        spec: the table spec; its first column is the id.
        first_id: the id at which the first run starts.
        ids_per_sync: the maximum number of ids per sync, which limits the work redone on failure.
        start_time: skips ahead to the first record whose `time_column` is at or after this time.
            The cursor never moves back, so a time already reached by an earlier run has no effect.
        ids_follow_time: whether `start_time` may be located by sampling ids. This avoids most
            requests to a live API, but can miss a record whose timestamp is later than those of
            neighbouring ids.
    """

    fetch: IdFetcher
    spec: TableSpec
    state: Warehouse
    run: SyncRun
    last_id: int
    first_id: int = 1
    ids_per_sync: int | None = None
    time_column: str | None = None
    start_time: datetime | None = None
    ids_follow_time: bool = False

    @property
    def specs(self) -> list[TableSpec]:
        return [_delivered(Table.empty(self.state.spark, self.spec), self.run).spec]

    def backlog(self) -> int:
        """Return the number of ids remaining after the cursor."""
        return max(0, self.last_id - self._position(self._saved())["cursor"])

    def extract(self, names: Sequence[str]) -> ExtractResult:
        spark = self.state.spark
        cursor_state = self._saved()
        position = self._skip_ahead(**self._position(cursor_state))
        cursor = position["cursor"]
        end_id = (
            min(cursor + self.ids_per_sync, self.last_id)
            if self.ids_per_sync
            else self.last_id
        )
        fetch = (
            self.fetch
            if cursor < end_id
            else lambda _: create_metadata_df(spark, [], ATTEMPT_SCHEMA)
        )

        responses_df = checkpoint(scan_ids(fetch, IdRange(cursor + 1, end_id)))
        failed_df = responses_df.where("outcome IN ('failed', 'gave_up')").drop("body")
        return ExtractResult(
            tables=[
                _delivered(decode_loaded_records(responses_df, self.spec), self.run)
            ],
            completed=self.run.covering(spark, names),
            reports=[
                stamp(
                    Table.of(f"{self.spec.name}_failures", failed_df, key=["id"]),
                    self.run,
                )
            ],
            never_null=frozenset([SOURCE_NAME, SYNC_TIME, self.spec.names[0]]),
            is_staged=True,
            commit=partial(
                cursor_state.update, position | {"cursor": max(cursor, end_id)}
            ),
        )

    def first_ids_since(
        self, timestamps: Sequence[datetime], id_range: IdRange
    ) -> list[int | None]:
        """Return the lowest record id at or after each timestamp. Ids need not be in time order."""
        min_id_exprs = (
            F.min(F.when(F.col("time") >= timestamp, F.col("id")))
            for timestamp in timestamps
        )
        return list(self._times(id_range).agg(*min_id_exprs).first())

    def _skip_ahead(self, cursor: int, start_seconds: float | None) -> dict:
        """Advance the cursor to just before the first record since `start_time`, else to `last_id`."""
        start_time = self.start_time
        should_advance = start_time and (
            start_seconds is None or start_time.timestamp() > start_seconds
        )
        if should_advance and cursor < self.last_id:
            search_range = self._narrow(IdRange(cursor + 1, self.last_id), start_time)
            (start_id,) = self.first_ids_since([start_time], search_range)
            cursor = self.last_id if start_id is None else start_id - 1
            start_seconds = (
                start_seconds if start_id is None else start_time.timestamp()
            )
        return {"cursor": cursor, "start_seconds": start_seconds}

    def _narrow(self, id_range: IdRange, timestamp: datetime) -> IdRange:
        """Narrow the range around a timestamp by sampling evenly spaced ids until it stops shrinking."""
        while (
            self.ids_follow_time
            and (step := (id_range.last - id_range.first) // PROBES_PER_PASS) > 1
        ):
            max_id_before = F.max(F.when(F.col("time") < timestamp, F.col("id")))
            min_id_since = F.min(F.when(F.col("time") >= timestamp, F.col("id")))
            bounds = F.coalesce(max_id_before, F.lit(id_range.first)), F.coalesce(
                min_id_since, F.lit(id_range.last)
            )
            narrowed_range = IdRange(
                *sorted(self._times(replace(id_range, step=step)).agg(*bounds).first())
            )
            if narrowed_range == id_range:
                break
            id_range = narrowed_range
        return id_range

    def _times(self, id_range: IdRange) -> DataFrame:
        spec = self.spec.with_only([self.spec.columns[0], self.spec[self.time_column]])
        return decode_loaded_records(scan_ids(self.fetch, id_range), spec).rows.toDF(
            "id", "time"
        )

    def _position(self, cursor_state: VersionedState) -> dict:
        return cursor_state.value or {
            "cursor": self.first_id - 1,
            "start_seconds": None,
        }

    def _saved(self) -> VersionedState:
        return self.state.state(f"{self.run.source_name}.{self.spec.name}.cursor")


@dataclass(frozen=True)
class TimeCursorSource:
    """Source for an API queried per `scope`, such as a parent row, for rows since a timestamp.

    Each scope has its own cursor in the state table `<source>.<table>.cursors`, so a frequently
    updated scope cannot cause another to skip rows. Rows at the cursor are refetched because new
    rows may share that timestamp. Late-arriving rows older than the cursor are never loaded. If a
    run fetches several versions of a row, only the latest is returned.
    """

    serve: IncrementalFetcher
    spec: TableSpec
    state: Warehouse
    run: SyncRun
    scope: str
    time_column: str

    @property
    def specs(self) -> list[TableSpec]:
        return [_delivered(Table.empty(self.state.spark, self.spec), self.run).spec]

    def extract(self, names: Sequence[str]) -> ExtractResult:
        cursor_columns = [
            ColumnSpec(n, self.spec[n].data_type)
            for n in (self.scope, self.time_column)
        ]
        cursor_table_name = f"{self.run.source_name}.{self.spec.name}.cursors"
        cursor_spec = TableSpec(
            cursor_table_name,
            cursor_columns,
            key=[self.scope],
            version=[self.time_column],
        )

        fetched = Table(
            self.spec, checkpoint(self.serve(self.state.stored_rows(cursor_spec)))
        )
        deduplicated = fetched.with_rows(
            latest(fetched.rows, self.spec.key, self.spec.version)
        )
        return ExtractResult(
            tables=[_delivered(deduplicated.select(*self.spec.names), self.run)],
            completed=self.run.covering(self.state.spark, names),
            never_null=frozenset([SOURCE_NAME, SYNC_TIME]),
            is_staged=True,
            commit=partial(
                self.state.upsert,
                Table(cursor_spec, fetched.select(*cursor_spec.names).rows),
            ),
        )


def make_incremental_replay_fetcher(
    recorded_df: DataFrame, scope: str, time_column: str
) -> IncrementalFetcher:
    """Create a fetcher that replays recorded rows. Rows with a null timestamp are never returned."""

    def fetch(cursors_df: DataFrame) -> DataFrame:
        timestamp = column(time_column)
        joined_df = recorded_df.join(
            cursors_df.withColumnRenamed(time_column, "_cursor"), scope, "left"
        )
        return joined_df.where(timestamp >= F.coalesce("_cursor", timestamp)).drop(
            "_cursor"
        )

    return fetch


def _delivered(table: Table, run: SyncRun) -> Table:
    """Add sync metadata and mark the table incremental, with later runs overwriting earlier rows."""
    return stamp(table, run).declare(incremental=True, version=[SYNC_TIME])
