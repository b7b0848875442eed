"""Load a feed into a single collection of keyed records, for schemaless multi-table stores."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from instep.frames import with_columns_evaluated_once, create_metadata_df, stage
from instep.functions import json_values
from instep.model import (
    SYNC_METADATA_COLUMNS,
    SYNC_TIME,
    ColumnSpec,
    Table,
    TableSpec,
    get_incremental_table_names,
)
from instep.operators.quarantine import (
    REJECT_REASON,
    build_quarantine_table,
    get_first_failure_reason,
)
from instep.sources.feed import get_completed_tables, inserts, with_sync_metadata
from instep.sources.source import ExtractResult

COLLECTION_SPEC = TableSpec(
    "resources",
    [
        *SYNC_METADATA_COLUMNS,
        ColumnSpec("table_name"),
        ColumnSpec("id"),
        ColumnSpec("seq", "int64"),
        ColumnSpec("fields", "map<string,string>"),
    ],
    key=["table_name", "id"],
    version=[SYNC_TIME, "seq"],
    partition_by=["table_name"],
    scope=["table_name"],
)

_DECLARED_TABLES_SCHEMA = (
    "table_name string, key_names array<string>, names array<string>"
)


@dataclass(frozen=True)
class FeedCollection:
    """Source that loads the inserts of all declared tables into `resources` in one pass and write.

    `fields` maps each declared column to its JSON text, or to null. `id` is a JSON array of the
    primary key values, or `seq` if the table has no primary key. Inserts go to
    `resources_quarantine` if their table or run is unknown, their payload is not a JSON object,
    or any of their key values is not a string.
    """

    messages: DataFrame
    runs: DataFrame
    declared: Sequence[TableSpec]

    @property
    def specs(self) -> list[TableSpec]:
        return [COLLECTION_SPEC]

    def extract(self, names: Sequence[str]) -> ExtractResult:
        validated_df = stage(self._checked())
        quarantine_columns = ["table_name", "seq", "payload", REJECT_REASON]
        rejected_df = validated_df.where(F.isnotnull(REJECT_REASON)).select(
            quarantine_columns
        )
        is_full_refresh = ~F.col("table_name").isin(
            get_incremental_table_names(self.declared)
        )
        completed_df = get_completed_tables(self.runs).where(is_full_refresh)
        completed_df = completed_df.withColumnRenamed("table_name", "scope")
        return ExtractResult(
            tables=[
                Table(
                    COLLECTION_SPEC,
                    validated_df.where(F.isnull(REJECT_REASON)).select(
                        COLLECTION_SPEC.names
                    ),
                )
            ],
            completed=completed_df.withColumn(
                "table_name", F.lit(COLLECTION_SPEC.name)
            ),
            reports=[
                build_quarantine_table(
                    Table.of(COLLECTION_SPEC.name, rejected_df, sensitive=["payload"])
                )
            ],
            never_null=frozenset(COLLECTION_SPEC.names),
            is_staged=True,
        )

    def _checked(self) -> DataFrame:
        declared_tables = [
            (spec.name, list(spec.key), spec.names) for spec in self.declared
        ]
        declared_tables = create_metadata_df(
            self.messages.sparkSession, declared_tables, _DECLARED_TABLES_SCHEMA
        )
        df = with_sync_metadata(inserts(self.messages), self.runs, keep_unknown=True)
        df = df.join(declared_tables, "table_name", "left")
        df = with_columns_evaluated_once(
            df, members=json_values.parse_object(F.col("payload"))
        )
        members, key = F.col("members"), F.col("key")
        key_values = F.transform(
            "key_names", lambda name: json_values.read(members[name])
        )
        df = df.withColumn("key", key_values)
        checks = {
            "undeclared table": F.isnull("names"),
            "unknown run": F.isnull(SYNC_TIME),
            "payload is no JSON object": members.isNull(),
            "incomplete key": F.exists(key, lambda value: value.isNull()),
        }
        derived_columns = {
            "id": F.when(F.size(key) > 0, F.to_json(key)).otherwise(
                F.col("seq").cast("string")
            ),
            "fields": F.map_from_arrays(
                "names", F.transform("names", lambda name: members[name])
            ),
            "payload": F.when(F.isnotnull(REJECT_REASON), F.col("payload")),
        }
        df = df.withColumn(REJECT_REASON, get_first_failure_reason(checks)).withColumns(
            derived_columns
        )
        return df.select(*COLLECTION_SPEC.names, "payload", REJECT_REASON)
