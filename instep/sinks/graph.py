"""Conversion of rows to labelled graph vertices. Edges are not created."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from instep.frames import with_columns_evaluated_once, create_metadata_df
from instep.functions import json_text, json_values
from instep.model import SOURCE_NAME, SYNC_TIME, Table, TableSpec
from instep.operators.quarantine import split_rejects
from instep.sinks.documents import as_documents

_DECLARED_TABLES_SCHEMA = (
    "table_name string, key_names array<string>, property_names array<string>"
)


def as_vertices(collection: Table) -> Table:
    """Convert the `fields` of a `FeedCollection` to a `body`, omitting null properties."""
    non_null_fields = F.map_filter("fields", lambda _, value: value.isNotNull())
    return as_documents(collection.with_values({"fields": non_null_fields}))


def to_vertices(records: DataFrame, specs: Sequence[TableSpec]) -> tuple[Table, Table]:
    """Convert the records of all declared tables to vertices in a single pass.

    Each vertex is labelled with its table name and identified by its declared key; a record with
    a higher `seq` replaces all its properties. Tables without a key get one vertex per `seq`.
    Null properties are omitted.

    Returns:
        The `vertices` table, and the records quarantined for a missing or non-string key value.
    """
    table_metadata = [(spec.name, list(spec.key), spec.names) for spec in specs]
    lineage_cols = [
        name for name in (SOURCE_NAME, SYNC_TIME) if name in records.columns
    ]
    members = json_values.parse_object(F.col("payload"))

    def get_key_value(name: Column) -> Column:
        return json_values.read(F.try_element_at("members", name))

    def is_property(name: Column, value: Column) -> Column:
        return F.array_contains("property_names", name) & value.isNotNull()

    df = (
        with_columns_evaluated_once(
            records.select("table_name", "seq", "payload", *lineage_cols),
            members=members,
        )
        .where(F.col("members").isNotNull())
        .join(
            create_metadata_df(
                records.sparkSession, table_metadata, _DECLARED_TABLES_SCHEMA
            ),
            "table_name",
        )
    )
    df = with_columns_evaluated_once(df, key=F.transform("key_names", get_key_value))
    has_incomplete_key = F.exists("key", lambda value: value.isNull())
    keys_table = Table.of("vertices", df.select("table_name", "seq", "key"))
    _, rejected = split_rejects(keys_table, {"incomplete key": has_incomplete_key})

    has_key = F.size("key") > 0
    vertices_df = (
        df.where(~has_incomplete_key)
        .withColumn("properties", F.map_filter("members", is_property))
        .select(
            F.col("table_name").alias("label"),
            F.when(has_key, F.to_json("key"))
            .otherwise(F.col("seq").cast("string"))
            .alias("id"),
            "seq",
            F.when(has_key, F.array_join("key", "|")).alias("vertex_key"),
            json_text.object_from_members(F.col("properties")).alias("properties"),
            F.size("properties").alias("property_count"),
            *lineage_cols,
        )
    )
    types = {"properties": "json"}
    return (
        Table.of("vertices", vertices_df, types, key=["label", "id"], version=["seq"]),
        rejected,
    )
