"""Tests for syncing a small message feed of inserts and deletes. All secrets are fake."""

import json

import pytest
from pyspark.sql import functions as F

from instep.functions.times import utc
from instep.jobs.datasets import MESSAGES, RUNS, columns
from instep.model import TableSpec
from instep.operators.columns import change_table_name
from instep.operators.masking import obfuscate_columns
from instep.plans.destination import Destination
from instep.plans.steps import Step
from instep.plans.sync import sync
from instep.sources.feed import MessageFeed
from instep.sources.shards import Shard, ShardedSource
from tests.support import assert_same_rows, frame, records

TABLE_SPECS = [
    TableSpec("disks", columns(name="utf8", token="utf8", tags="json"), ["name"]),
    TableSpec("notes", columns(name="utf8"), ["name"], parent="disks"),
]
SHARING_STEPS = [
    Step(change_table_name, "inv_{{TABLE}}"),
    Step(obfuscate_columns, ["token"]),
]


def insert(seq, run_id, name, table_name="disks", parent=None, payload=None):
    payload = payload or json.dumps({"name": name, "token": "hush"})
    return (
        seq,
        None,
        run_id,
        "insert",
        table_name,
        "client",
        name,
        parent,
        payload,
        None,
        None,
    )


def delete(seq, run_id, name):
    predicate_groups = [("AND", [("name", name)])]
    return (
        seq,
        None,
        run_id,
        "delete",
        "disks",
        "client",
        None,
        None,
        None,
        predicate_groups,
        None,
    )


def make_feed(spark, run_ids, *messages, **options):
    runs = [
        (n, f"id{n}", "prod", utc(2024, 1, n), n == 1, ["disks", "notes"])
        for n in run_ids
    ]
    dfs = frame(spark, MESSAGES.ddl, messages), frame(spark, RUNS.ddl, runs)
    return MessageFeed(*dfs, TABLE_SPECS, with_deletes=True, **options)


@pytest.mark.parametrize("needs_object", [True, False])
def test_masked_value_is_never_stored_in_plaintext(spark, warehouse, needs_object):
    truncated_json = '{"token":"hush"'
    repairable = insert(5, 1, None, "notes", payload='{"name":"n"}')
    invalid_messages = [
        insert(1, 1, None),
        insert(2, 1, "a", payload=truncated_json),
        insert(3, 1, "b", "unknown"),
    ]
    source = make_feed(
        spark,
        [1],
        *invalid_messages,
        insert(4, 1, "c"),
        repairable,
        needs_object=needs_object,
    )

    sync(spark, [source], [Destination(warehouse, steps=SHARING_STEPS)])

    assert "hush" not in str(
        [records(warehouse.read(name)) for name in warehouse.names()]
    )
    quarantined_notes_df = warehouse.read("messages_quarantine").where(
        "table_name = 'notes'"
    )
    assert_same_rows(quarantined_notes_df.select("payload"), [('{"name":"n"}',)])


def test_loads_payload_exceeding_spark_json_parser_limits(spark, warehouse):
    tags = "[" * 1500 + "9" * 1500 + "]" * 1500
    payload = f'{{"{"k" * 50_001}": 0, "name": "x", "tags": {tags}, "name": "a"}}'

    sync(
        spark,
        [make_feed(spark, [1], insert(1, 1, "a", payload=payload))],
        [Destination(warehouse)],
    )

    assert_same_rows(warehouse.read("disks").select("name", "tags"), [("a", tags)])


def test_feed_is_scanned_once_for_tables_rejects_deletes_and_summary(spark, warehouse):
    source = make_feed(
        spark, [1], insert(1, 1, "a"), insert(2, 1, None), delete(3, 1, "a")
    )
    rows_read = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(
        lambda seq: rows_read.add(1) or seq, "long"
    ).asNondeterministic()
    messages_df = source.messages.withColumn("seq", counting_udf("seq"))

    instrumented_feed = MessageFeed(
        messages_df, source.runs, TABLE_SPECS, with_deletes=True
    )
    sync(spark, [instrumented_feed], [Destination(warehouse, summary=True)])

    assert rows_read.value == 3


def test_summary_records_destination_group_and_shard_without_duplicates(
    spark, warehouse, tmp_path
):
    source = ShardedSource(
        make_feed(spark, [1, 2], insert(1, 1, "a"), insert(2, 2, "b")), Shard(1, 1)
    )
    options = {
        "name": "vault",
        "summary": True,
        "summary_lines": str(tmp_path / "lines"),
    }
    destination = Destination(
        warehouse, "overwrite", SHARING_STEPS, False, "{{DAY}}-{{SYNC_ID}}", **options
    )

    for _ in range(2):
        sync(spark, [source], [destination])

    summary_columns = "destination_name sync_group_id shard_num table_names tables.table_name resources"
    expected = [
        ("vault", "01-id1", 1, ["inv_disks", "inv_notes"], ["disks", "notes"], 1)
    ]
    for summaries_df in (
        warehouse.read("sync_summaries"),
        spark.read.json(destination.summary_lines),
    ):
        assert_same_rows(summaries_df.select(summary_columns.split()), expected)
    group_ids_df = warehouse.read("inv_disks").select("_sync_group_id")
    assert_same_rows(group_ids_df, zip(["01-id1", "02-id2"]))
