"""Append-only, time-partitioned history tables with partition-level retention."""

import uuid
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from instep.filesystem import HadoopDirectory, VersionedState, escape_folder_name
from instep.functions.times import format_period_column, format_period
from instep.model import SYNC_TIME, Table, TableSpec
from instep.operators.retention import get_sync_time_or_epoch
from instep.session import map_concurrently
from instep.sinks.layout import PARTITION

_WRITER = "_writer"


class RollingHistoryStore:
    """An append-only store whose partitions expire `time_to_live` after their period ends.

    `grain` is the hour, day, month or year of the sync time, or None to disable time partitioning.

    Each instance writes to its own subfolders and never deletes another writer's files. Expired
    files from earlier runs are still hidden from `read`, and `expire` lists their partitions for
    a retention job.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        grain: str | None = "day",
        time_to_live: timedelta | None = None,
    ) -> None:
        if time_to_live is not None and (grain is None or time_to_live < timedelta(0)):
            raise ValueError(
                "partitions expire only if they are by time, and not before they end"
            )
        self._spark = spark
        self._folder = HadoopDirectory(spark, root)
        self._grain = grain
        self._time_to_live = time_to_live
        self._writer = uuid.uuid4().hex
        self._made: set[str] = set()

    def check(self, specs: Sequence[TableSpec]) -> None:
        """Validate that every table has a sync time column."""
        for spec in specs:
            spec.require(SYNC_TIME)

    def append(self, table: Table) -> None:
        """Append rows, including late-arriving ones, unless their partition has expired."""
        table_dir = escape_folder_name(table.name)
        partition = (
            format_period_column(get_sync_time_or_epoch(), self._grain)
            if self._grain
            else F.lit("all")
        )
        df = self._alive(
            table.rows.withColumns({PARTITION: partition, _WRITER: F.lit(self._writer)})
        )
        existing_partitions = self._partitions(table_dir)
        writer = df.hint("rebalance", PARTITION).write.mode("append")
        writer.partitionBy(PARTITION, _WRITER).parquet(
            f"{self._folder.uri}/{table_dir}"
        )
        self._made.update(self._partitions(table_dir) - existing_partitions)

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table's unexpired rows, including the `_partition` column."""
        reader = self._spark.read.schema(
            f"{spec.ddl}, {PARTITION} string, {_WRITER} string"
        )
        df = reader.parquet(f"{self._folder.uri}/{escape_folder_name(spec.name)}")
        return self._alive(df).drop(_WRITER)

    def expire(self, now: datetime) -> list[str]:
        """Expire partitions in all tables, and return those still holding other writers' files."""
        if self._time_to_live is None:
            raise ValueError("this history has no time to live")
        watermark = self._horizon()
        watermark.update(
            max(
                watermark.value or "",
                format_period(now - self._time_to_live, self._grain),
            )
        )
        table_dirs = [name for name in self._folder.names() if not name.startswith("_")]
        partitions = sorted(
            partition for name in table_dirs for partition in self._partitions(name)
        )
        expired = [p for p in partitions if p.rpartition("=")[2] < watermark.value]
        map_concurrently(self._spark, self._remove_own_files, expired)
        return [f"{self._folder.uri}/{p}" for p in expired if self._folder.exists(p)]

    def _remove_own_files(self, partition: str) -> None:
        self._folder.remove_own(f"{partition}/{_WRITER}={self._writer}", recursive=True)
        if partition in self._made and not self._folder.names(partition):
            self._folder.remove_own(partition, recursive=False)

    def _partitions(self, table_dir: str) -> set[str]:
        return {
            f"{table_dir}/{n}"
            for n in self._folder.names(table_dir)
            if n.startswith(f"{PARTITION}=")
        }

    def _alive(self, df: DataFrame) -> DataFrame:
        return df.where(F.col(PARTITION) >= (self._horizon().value or ""))

    def _horizon(self) -> VersionedState:
        """Open the retention watermark, which holds the name of the oldest unexpired partition."""
        return VersionedState(self._folder, "_horizon")
