"""Partitioning and sorting of stored tables, for partition pruning and data skipping."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from instep.datatypes import element_type, is_record_type, quote
from instep.filesystem import escape_folder_name
from instep.functions.text import matches_glob
from instep.functions.times import format_period_column
from instep.model import ROW_ID, SYNC_TIME, Table, TableSpec

PARTITION = "_partition"


@dataclass(frozen=True, kw_only=True)
class LayoutRule:
    """A layout rule for tables matching the `tables` globs. Exclusions take precedence."""

    tables: Sequence[str] = ("*",)
    skip_tables: Sequence[str] = ()
    skip_incremental: bool = False

    def applies_to(self, spec: TableSpec) -> bool:
        skipped_by_name = matches_glob(spec.name, self.skip_tables)
        skipped_as_incremental = self.skip_incremental and spec.incremental
        return (
            matches_glob(spec.name, self.tables)
            and not skipped_by_name
            and not skipped_as_incremental
        )


@dataclass(frozen=True)
class PartitionRule(LayoutRule):
    """Partition by the hour, day, month or year of the sync time."""

    grain: str


@dataclass(frozen=True)
class SortRule(LayoutRule):
    """Sort by these columns instead of the default sort key."""

    columns: Sequence[str]


AnyRule = TypeVar("AnyRule", bound=LayoutRule)


@dataclass(frozen=True)
class ClusteredStore:
    """An append-only store of Parquet tables, partitioned and sorted according to layout rules."""

    spark: SparkSession
    root: str
    partition_rules: Sequence[PartitionRule] = ()
    sort_rules: Sequence[SortRule] = ()

    def check(self, specs: Sequence[TableSpec]) -> None:
        """Raise on ambiguous rules or missing sort columns before anything is written."""
        for spec in specs:
            _get_matching_rule(self.partition_rules, spec)
            self.sort_key(spec)

    def sort_key(self, spec: TableSpec) -> list[str]:
        """Return the sort rule's columns, defaulting to scalar key and not-null columns plus row ID."""
        if rule := _get_matching_rule(self.sort_rules, spec):
            spec.require(*rule.columns)
            return list(rule.columns)
        sort_cols = [
            c.name
            for c in spec.columns
            if (c.not_null or c.name in spec.key)
            and _is_scalar(c.data_type)
            and c.name != ROW_ID
        ]
        return [*sort_cols, ROW_ID] if ROW_ID in spec else sort_cols

    def append(self, table: Table) -> None:
        """Append rows to their partitions, or to a single `all` partition if no rule matches."""
        rule = _get_matching_rule(self.partition_rules, table.spec)
        partition = (
            format_period_column(F.col(SYNC_TIME), rule.grain, separator="")
            if rule
            else F.lit("all")
        )
        df = table.rows.withColumn(PARTITION, F.coalesce(partition, F.lit("none")))
        _append_partitions(df, self._folder(table.spec), self.sort_key(table.spec))

    def read(self, spec: TableSpec) -> DataFrame:
        return read_partitions(self.spark, self._folder(spec), spec)

    def _folder(self, spec: TableSpec) -> str:
        return f"{self.root}/{escape_folder_name(spec.name)}"


def append_time_partitioned(table: Table, folder: str, grain: str = "day") -> None:
    """Append rows to hourly, daily, monthly or yearly partitions such as `instances-2024-03-01`.

    Late-arriving rows go to the partition for their period, and rows with a null sync time go to
    `<table>-none`. Each partition is a folder that can be read or dropped independently.
    """
    df = table.rows.withColumn(
        PARTITION, _build_time_partition_name(table.name, F.col(SYNC_TIME), grain)
    )
    _append_partitions(df, folder, sort_key=())


def read_partitions(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    """Read a partitioned table. Filtering on `_partition` enables partition pruning."""
    return spark.read.schema(f"{spec.ddl}, {PARTITION} string").parquet(folder)


def is_partition_expired(
    table_name: str, grain: str, time_to_live: timedelta, now: datetime
) -> Column:
    """Check whether an entire time partition has expired, using only its name.

    A partition expires `time_to_live` after its period ends. The partition for null sync times
    is always expired.
    """
    oldest_retained = _build_time_partition_name(
        table_name, F.lit(now - time_to_live), grain
    )
    return (F.col(PARTITION) < oldest_retained) | (
        F.col(PARTITION) == f"{table_name}-none"
    )


def _build_time_partition_name(
    table_name: str, sync_time: Column, grain: str
) -> Column:
    return F.concat(
        F.lit(f"{table_name}-"),
        F.coalesce(format_period_column(sync_time, grain), F.lit("none")),
    )


def _append_partitions(df: DataFrame, folder: str, sort_key: Sequence[str]) -> None:
    """Append rows, range-partitioned by any sort key to enable file skipping and split large periods."""
    sort_cols = [PARTITION, *map(quote, sort_key)]
    sorted_df = (
        df.repartitionByRange(*sort_cols) if sort_key else df
    ).sortWithinPartitions(*sort_cols)
    sorted_df.write.mode("append").partitionBy(PARTITION).parquet(folder)


def _get_matching_rule(rules: Sequence[AnyRule], spec: TableSpec) -> AnyRule | None:
    matching = [rule for rule in rules if rule.applies_to(spec)]
    if len(matching) > 1:
        raise ValueError(f"table {spec.name} matches more than one rule: {matching}")
    return matching[0] if matching else None


def _is_scalar(data_type: str) -> bool:
    return not (
        data_type == "json" or element_type(data_type) or is_record_type(data_type)
    )
