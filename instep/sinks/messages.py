"""Serialization of rows to the `topic`, `key` and `value` columns used by Spark's Kafka sink."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from instep.formats import Csv
from instep.frames import column, escape_partition_values, unescape_partition_values
from instep.functions import json_text
from instep.model import PARENT_ID, ROW_ID, SOURCE_NAME, SYNC_TIME, Table
from instep.operators.conform import conform_types
from instep.operators.records import RECORD_FIELDS, quote_invalid_json, row_to_json

_LINEAGE_COLUMNS = (ROW_ID, PARENT_ID, SOURCE_NAME, SYNC_TIME)


def records_to_messages(records: DataFrame) -> DataFrame:
    """Convert each record to a null-key message on its table's topic, preserving `seq`.

    The value is the payload as single-line JSON, with the lineage fields added.
    """
    lineage = json_text.object_from_values(
        {name: F.col(RECORD_FIELDS[name]) for name in _LINEAGE_COLUMNS}
    )
    value = json_text.concat_objects(
        json_text.drop_members(F.col("payload"), _LINEAGE_COLUMNS), lineage
    )
    return records.select("seq", *_build_message_columns(F.col("table_name"), value))


def table_to_messages(
    table: Table, csv: Csv | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Serialize each row of a typed table to a null-key message, as JSON or as CSV if `csv` is set.

    Columns listed in `keep` are passed through alongside the message columns.
    """
    if csv:
        table = conform_types(table, csv.profile)
        value = F.to_csv(F.struct("*"), csv.write_options())
    else:
        table = quote_invalid_json(table)
        value = row_to_json(table, table.spec.names)
    return table.rows.select(
        *map(column, keep), *_build_message_columns(F.lit(table.name), value)
    )


def write_outbox(messages: DataFrame, folder: str) -> DataFrame:
    """Append messages to an outbox partitioned by topic, and return its full contents."""
    escape_partition_values(messages, ["topic"]).write.mode("append").partitionBy(
        "topic"
    ).parquet(folder)
    outbox_df = messages.sparkSession.read.schema(messages.schema).parquet(folder)
    return unescape_partition_values(outbox_df, ["topic"])


def _build_message_columns(topic: Column, value: Column) -> list[Column]:
    return [
        topic.alias("topic"),
        F.lit(None).cast("string").alias("key"),
        value.alias("value"),
    ]
