"""Read tables from their message topics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from instep.formats import Csv
from instep.functions import json_values
from instep.model import ColumnSpec, Table, TableSpec
from instep.operators.conform import restore_types
from instep.operators.records import project_columns


def read_topic(messages_df: DataFrame, spec: TableSpec) -> Table:
    """Decode a table's JSON topic from the earliest offset, deduplicating by message position.

    `messages_df` has `topic`, `offset` and `value`, plus `partition` if offsets repeat across
    partitions. The offset is returned as `_offset`. Messages that are not JSON objects are kept,
    with `_readable` set to false.
    """
    df = _deduplicate_messages(messages_df, spec.name)
    df = df.withColumn("record", json_values.parse_object(F.col("value")))
    columns = [
        "offset",
        F.isnotnull("record"),
        *project_columns(F.col("record"), spec.columns),
    ]
    spec = _add_envelope_columns(spec, ColumnSpec("_readable", "bool"))
    return Table(spec, df.select(columns).toDF(*spec.names))


def read_csv_topic(messages_df: DataFrame, spec: TableSpec, csv: Csv) -> Table:
    """Decode a table's CSV topic from the earliest offset, deduplicating by message position."""
    fields = F.from_csv("value", csv.profile.stored_spec(spec).ddl, csv.read_options())
    df = _deduplicate_messages(messages_df, spec.name).withColumn("fields", fields)
    df = df.selectExpr("offset AS _offset", "fields.*")
    return restore_types(df, _add_envelope_columns(spec), csv.profile)


def _deduplicate_messages(messages_df: DataFrame, topic: str) -> DataFrame:
    dedup_keys = [
        name for name in ("partition", "offset") if name in messages_df.columns
    ]
    topic_df = messages_df.where(F.col("topic") == topic)
    return topic_df.select(*dedup_keys, F.col("value").cast("string")).dropDuplicates(
        dedup_keys
    )


def _add_envelope_columns(spec: TableSpec, *extra_columns: ColumnSpec) -> TableSpec:
    return spec.with_only(
        [ColumnSpec("_offset", "int64"), *extra_columns, *spec.columns]
    )
