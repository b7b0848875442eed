"""Read a feed of sync messages: inserts, deletes and errors for many tables and runs in one stream.

Each message has `seq`, `run_id`, `kind`, `table_name` and `client_id`; inserts also have `row_id`,
`parent_id` and a JSON `payload`. The run log records each run's `run_id`, `sync_id`, `source_name`,
`sync_time`, `completed` flag and `table_names`.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from instep.frames import (
    collect_metadata,
    with_columns_evaluated_once,
    route,
    union_all,
)
from instep.functions import json_values
from instep.model import (
    CLIENT_ID,
    ID_COLUMNS,
    ROW_ID,
    SEQ,
    SOURCE_NAME,
    SYNC_METADATA_COLUMNS,
    SYNC_ID,
    SYNC_TIME,
    UNREADABLE_PAYLOAD,
    ColumnSpec,
    Table,
    TableSpec,
)
from instep.operators.merge import latest
from instep.operators.metrics import table_durations
from instep.operators.quarantine import (
    REJECT_REASON,
    build_quarantine_table,
    get_first_failure_reason,
)
from instep.operators.records import RECORD_FIELDS, project_columns
from instep.session import map_concurrently
from instep.sources.source import ExtractResult

RECORD_KEY = ["table_name", "row_id"]

_LINEAGE_COLUMNS = (
    *SYNC_METADATA_COLUMNS,
    *ID_COLUMNS,
    ColumnSpec(SEQ, "int64"),
    ColumnSpec(CLIENT_ID),
    ColumnSpec(SYNC_ID),
)
_INSERT_FIELDS = [
    "seq",
    "run_id",
    "table_name",
    "client_id",
    "row_id",
    "parent_id",
    "payload",
]
_SYNC_METADATA_EXPRS = [f"source_name AS {SOURCE_NAME}", f"sync_time AS {SYNC_TIME}"]


def read_specs(declarations: DataFrame) -> list[TableSpec]:
    """Convert a DataFrame of table declarations to table specs, sorted by name."""

    def build_spec(row: Row) -> TableSpec:
        columns = [
            ColumnSpec(c.name, c.data_type, c.not_null, c.is_unique, c.is_cursor)
            for c in row.column_specs
        ]
        key_columns = [c for c in row.column_specs if c.pk_position is not None]
        return TableSpec(
            row.table_name,
            columns,
            key=[c.name for c in sorted(key_columns, key=lambda c: c.pk_position)],
            parent=row.parent_table,
            incremental=row.is_incremental,
            sensitive=filter(None, row.sensitive_columns or ()),
        )

    return sorted(
        map(build_spec, collect_metadata(declarations, "tables")), key=lambda s: s.name
    )


def inserts(messages: DataFrame, *table_names: str) -> DataFrame:
    """Return the insert messages as records, optionally filtered to the given tables."""
    records = messages.where("kind = 'insert'").selectExpr(*_INSERT_FIELDS)
    return (
        records.where(F.col("table_name").isin(*table_names))
        if table_names
        else records
    )


def with_sync_metadata(
    records: DataFrame, runs: DataFrame, keep_unknown: bool = False
) -> DataFrame:
    """Add the source name and sync time of each record's run."""
    sync_metadata_df = runs.selectExpr("run_id", *_SYNC_METADATA_EXPRS)
    return records.join(sync_metadata_df, "run_id", "left" if keep_unknown else "inner")


def build_validation_checks(
    row_id: bool = True, payload: bool = True
) -> dict[str, Column]:
    """Build checks that flag inserts with a null row id or a payload that is not a JSON object."""
    checks = {}
    if row_id:
        checks["no row id"] = F.col("row_id").isNull()
    if payload:
        checks["payload is no JSON object"] = ~json_values.is_object(F.col("payload"))
    return checks


def get_latest_records(
    records: DataFrame, order_by: Sequence[str] = ("seq",)
) -> DataFrame:
    """Return the latest valid record for each table and row id."""
    valid_df = records.where(
        F.col("row_id").isNotNull() & json_values.is_object(F.col("payload"))
    )
    return latest(valid_df, RECORD_KEY, order_by)


def completed_runs(runs: DataFrame) -> DataFrame:
    """Return the source name and sync time of each completed run."""
    return runs.where("completed").selectExpr(*_SYNC_METADATA_EXPRS)


def get_completed_tables(runs: DataFrame) -> DataFrame:
    """Return the sync metadata of completed runs, with one row per run and `table_name`."""
    return runs.where("completed").selectExpr(
        *_SYNC_METADATA_EXPRS, "explode(table_names) AS table_name"
    )


def compute_run_metrics(
    messages: DataFrame, runs: DataFrame, progress_reports: DataFrame | None = None
) -> DataFrame:
    """Count each completed run's inserts and errors per table, before any validation.

    Duplicate messages are counted once. A table is `listed` if it is in the run's `table_names`
    or the run sent inserts for it. Durations come from `progress_reports`, if provided.
    """
    counts_df = (
        messages.where("kind IN ('insert', 'error')")
        .groupBy("run_id", "table_name", "kind")
        .agg(F.count_distinct("seq").alias("sent"))
        .selectExpr(
            "run_id",
            "table_name",
            "IF(kind = 'insert', sent, 0) AS resources",
            "IF(kind = 'error', sent, 0) AS errors",
            "bigint(NULL) AS duration_ms",
            "kind = 'insert' AS listed",
        )
    )
    run_tables_df = runs.selectExpr(
        "run_id", "explode_outer(table_names) AS table_name"
    )
    metric_dfs = [
        counts_df,
        run_tables_df.withColumn("listed", F.isnotnull("table_name")),
    ]
    if progress_reports is not None:
        metric_dfs.append(table_durations(progress_reports))
    completed_runs_df = runs.where("completed").selectExpr(
        "run_id", "sync_id", *_SYNC_METADATA_EXPRS
    )
    return union_all(metric_dfs).join(completed_runs_df, "run_id")


@dataclass(frozen=True)
class MessageFeed:
    """Source that extracts typed tables from a message feed.

    The feed is scanned once regardless of the number of tables: messages are validated, joined
    with sync metadata, parsed and routed to their tables in a single pass. Invalid inserts go to
    `messages_quarantine`.

    Attributes:
        declared: the table schemas. If None, every table found in the feed or the run log is
            extracted with its raw `payload`.
        needs_row_id: whether to quarantine inserts without a row id.
        needs_object: whether to quarantine inserts whose payload is not a JSON object.
        with_deletes: whether to forward delete messages from known runs to the destinations.
    """

    messages: DataFrame
    runs: DataFrame
    declared: Sequence[TableSpec] | None = None
    needs_row_id: bool = True
    needs_object: bool = True
    with_deletes: bool = False

    @cached_property
    def specs(self) -> list[TableSpec]:
        if self.declared is not None:
            return [self._delivered(spec) for spec in self.declared]
        run_tables_df = self.runs.selectExpr(
            "explode(table_names) AS table_name"
        ).dropna()
        names_df = run_tables_df.union(self.messages.select("table_name")).distinct()
        table_names = sorted(
            row.table_name for row in collect_metadata(names_df, "tables")
        )
        return [
            self._delivered(TableSpec(name, [ColumnSpec("payload", "json")]))
            for name in table_names
        ]

    def extract(self, names: Sequence[str]) -> ExtractResult:
        table_name = F.col("table_name")
        selected_specs = [spec for spec in self.specs if spec.name in names]
        in_scope = ~table_name.isin(
            [spec.name for spec in self.specs if spec.name not in names]
        )
        is_selected = table_name.isin(*names)
        checks = {
            "undeclared table": ~is_selected,
            "unknown run": F.col(SYNC_TIME).isNull(),
            **build_validation_checks(self.needs_row_id, self.needs_object),
        }
        fields = [
            "kind",
            *_INSERT_FIELDS,
            *(["where_groups"] if self.with_deletes else []),
        ]
        sync_metadata_df = self.runs.selectExpr(
            "run_id", *_SYNC_METADATA_EXPRS, f"sync_id AS {SYNC_ID}"
        )
        messages = (
            self.messages.where(in_scope)
            .selectExpr(*fields)
            .join(sync_metadata_df, "run_id", "left")
        )
        messages = messages.hint("rebalance", "table_name")
        is_insert = F.col("kind") == "insert"
        messages = with_columns_evaluated_once(
            messages,
            **{REJECT_REASON: F.when(is_insert, get_first_failure_reason(checks))},
        )
        is_valid_insert = is_insert & F.isnull(REJECT_REASON)
        if self.declared is not None:
            messages = self._opened(messages, is_valid_insert)
        dfs_by_table, unrouted_df, all_messages_df = route(
            messages, F.when(is_valid_insert, table_name), names
        )
        unrouted_df = unrouted_df.drop("record")
        rejected_df = unrouted_df.where(is_insert).drop("kind", "where_groups", SYNC_ID)
        deletes_df = unrouted_df.where(
            f"kind = 'delete' AND {SYNC_TIME} IS NOT NULL"
        ).where(is_selected)

        spark = self.messages.sparkSession
        non_null_id_columns = [ROW_ID] if self.needs_row_id else []
        return ExtractResult(
            tables=map_concurrently(
                spark,
                lambda spec: self._decode(dfs_by_table[spec.name], spec),
                selected_specs,
            ),
            completed=get_completed_tables(self.runs).where(is_selected),
            reports=[
                build_quarantine_table(
                    Table.of("messages", rejected_df, sensitive=["payload"])
                )
            ],
            figures=compute_run_metrics(all_messages_df, self.runs).where(
                is_selected | table_name.isNull()
            ),
            never_null=frozenset([SOURCE_NAME, SYNC_TIME, *non_null_id_columns]),
            is_staged=True,
            deletes=deletes_df if self.with_deletes else None,
            undecoded="payload" if self.declared is None else None,
        )

    def only_clients(self, predicate: Callable[[Column], Column]) -> Self:
        return replace(
            self, messages=self.messages.where(predicate(F.col("client_id")))
        )

    def _delivered(self, spec: TableSpec) -> TableSpec:
        columns = [*_LINEAGE_COLUMNS, *spec.columns]
        if self.declared is not None and not self.needs_object:
            columns.append(ColumnSpec(UNREADABLE_PAYLOAD))
        return replace(
            spec, columns=columns, key=spec.key or [ROW_ID], version=[SYNC_TIME, SEQ]
        )

    def _opened(self, messages: DataFrame, is_valid_insert: Column) -> DataFrame:
        """Parse valid payloads into `record`, keeping `payload` only where `record` is null."""
        parse = json_values.members if self.needs_object else json_values.parse_object
        parsed_df = with_columns_evaluated_once(
            messages, record=parse(F.when(is_valid_insert, F.col("payload")))
        )
        return parsed_df.withColumn(
            "payload", F.when(F.isnull("record"), F.col("payload"))
        )

    def _decode(self, records: DataFrame, spec: TableSpec) -> Table:
        lineage_fields = [RECORD_FIELDS[column.name] for column in _LINEAGE_COLUMNS]
        if self.declared is None:
            return Table(
                spec, records.selectExpr(*lineage_fields, "payload").toDF(*spec.names)
            )
        declared_columns = [
            c
            for c in spec.columns[len(_LINEAGE_COLUMNS) :]
            if c.name != UNREADABLE_PAYLOAD
        ]
        value_columns = project_columns(F.col("record"), declared_columns)
        if UNREADABLE_PAYLOAD in spec:
            value_columns.append(F.when(F.isnull("record"), F.col("payload")))
        return Table(
            spec, records.select(*lineage_fields, *value_columns).toDF(*spec.names)
        )
