"""Jobs that publish rows to message brokers and delivery streams, and read them back."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from instep.formats import Csv
from instep.functions import json_values
from instep.jobs.datasets import (
    MESSAGES,
    POSTS,
    RUNS,
    Landed,
    columns,
    resolve_output_dir,
    select_result_columns,
)
from instep.model import SYNC_TIME, Table, TableSpec
from instep.operators.quarantine import split_rejects_materialized
from instep.session import run_concurrently
from instep.sinks.delivery import DeliveryLimits, pack_batches, write_batches
from instep.sinks.messages import records_to_messages, table_to_messages, write_outbox
from instep.sinks.warehouse import Warehouse
from instep.sources.feed import build_validation_checks, inserts, with_sync_metadata
from instep.sources.topics import read_csv_topic, read_topic

DELIVERY_LIMITS = DeliveryLimits()

VOLUMES = TableSpec(
    "cloud_volumes",
    columns(
        account_id="utf8",
        region="utf8",
        arn="utf8",
        volume_id="utf8",
        size_gb="int64",
        encrypted="bool",
        create_time="timestamp",
    ),
)


def publish_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each valid insert as a JSON message with lineage metadata, one topic per table.

    The outbox has the schema that a broker connector expects. Invalid inserts are quarantined.
    """
    landing = Landed(spark, data_dir)
    root = resolve_output_dir(spark, output_dir)
    inserts_df = inserts(landing.spread_table(MESSAGES).rows)
    records_df = with_sync_metadata(inserts_df, landing.rows(RUNS), keep_unknown=True)
    checks = {
        "unknown run": F.isnull(SYNC_TIME),
        **build_validation_checks(row_id=False),
    }
    valid, rejected = split_rejects_materialized(
        Table.of("messages", records_df), checks
    )

    outbox_df, _ = run_concurrently(
        spark,
        partial(write_outbox, records_to_messages(valid.rows), f"{root}/outbox"),
        partial(Warehouse(spark, f"{root}/log").upsert, rejected),
    )
    member_count = F.size(json_values.members(F.col("message_value")))
    result_df = outbox_df.selectExpr(
        "seq", "topic", "key message_key", "value message_value"
    )
    return result_df.withColumn("member_count", member_count)


def read_messages(
    spark: SparkSession, data_dir: str, spec: TableSpec = VOLUMES
) -> DataFrame:
    """Read a table's topic from the earliest offset and deserialize it with the declared schema."""
    inserts_df = inserts(Landed(spark, data_dir).rows(MESSAGES))
    messages_df = inserts_df.select("table_name", "seq", "payload").toDF(
        "topic", "offset", "value"
    )
    table = read_topic(messages_df, spec)
    return select_result_columns(
        table.rows.withColumnRenamed("_offset", "seq"), "seq", "_readable", *spec.names
    )


def publish_csv_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each post as a CSV message and return the rows as deserialized by a consumer."""
    posts = Landed(spark, data_dir).table(POSTS)
    csv = Csv()
    messages_df = table_to_messages(posts, csv, keep=["seq"]).withColumnRenamed(
        "seq", "offset"
    )
    outbox_df = write_outbox(messages_df, resolve_output_dir(spark, output_dir))
    return read_csv_topic(outbox_df, POSTS, csv).select(*POSTS.names).rows


def pack_delivery_batches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    limits: DeliveryLimits = DELIVERY_LIMITS,
) -> DataFrame:
    """Write inserts as compact records in batches that fit a delivery stream's limits.

    Returns each record's size and batch ID. Oversized records are rejected and stored separately.
    """
    inserts_df = inserts(Landed(spark, data_dir).rows(MESSAGES)).dropDuplicates(["seq"])
    batched_df = pack_batches(
        inserts_df.where(json_values.is_object(F.col("payload"))), limits
    )
    written_df = write_batches(batched_df, resolve_output_dir(spark, output_dir))
    return written_df.select(
        "seq", "table_name", "record_bytes", "rejected", "batch_id"
    )
