"""Test export jobs that have no SQL reference against pure Python, and check their output files."""

from collections import defaultdict
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq

from instep.jobs import exports
from instep.sinks.delivery import DeliveryLimits
from instep.sinks.warehouse import Warehouse
from tests.json_tokens import removed
from tests.plain import fnv1a
from tests.support import (
    INVALID,
    assert_same_rows,
    decode,
    landed,
    get_typed_value,
    newest,
    readable_inserts,
    records,
)


def by(key, rows):
    return {row[key]: row for row in rows}


def test_index_search_documents(spark, data_dir):
    key = ["account_id", "region", "instance_id"]
    body_columns = [*key, "arn", "state_name", "security_groups", "placement", "tags"]
    hashed = [
        {
            **r,
            "doc_id": fnv1a("-".join("(null)" if r[k] is None else r[k] for k in key)),
        }
        for r in landed(data_dir, "instance_extracts")
    ]
    expected = {
        r["doc_id"]: [
            "instances",
            r["seq"],
            *(r[k] for k in key),
            {k: r[k] for k in body_columns},
        ]
        for r in newest(hashed, ["doc_id"], "seq")
    }

    rows = [
        list(row.values())
        for row in records(exports.index_search_documents(spark, data_dir))
    ]

    assert len(rows) == len(expected)
    assert {
        doc_id: [*values, decode(text)] for doc_id, *values, text in rows
    } == expected


def test_store_nested_documents(spark, data_dir, warehouse):
    key = ["form_id", "response_id"]
    json_columns = ["metadata", "answers", "hidden"]
    decoded = [
        {
            **row,
            **{
                name: decode("null" if row[name] is None else row[name])
                for name in json_columns
            },
        }
        for row in landed(data_dir, "form_responses")
    ]
    valid = [row for row in decoded if INVALID not in row.values()]
    expected = {
        (r["form_id"], r["response_id"]): r for r in newest(valid, key, "visible_at")
    }

    rows = records(
        exports.store_nested_documents(spark, data_dir, warehouse.folder.uri)
    )

    assert len(rows) == len(expected)
    for row in rows:
        latest = expected[row["form_id"], row["response_id"]]
        answers = get_typed_value(latest, "answers", kind=list)
        assert row["visible_at"] == latest["visible_at"]
        assert decode(row["document"]) == {
            name: latest[name] for name in key + json_columns
        }
        assert row["platform"] == get_typed_value(latest, "metadata", "platform")
        assert row["answer_count"] == (None if answers is None else len(answers))
    invalid = {
        (r["response_id"], r["visible_at"]) for r in decoded if INVALID in r.values()
    }
    quarantined_df = warehouse.read("form_responses_quarantine").select(
        "response_id", "visible_at"
    )
    assert_same_rows(quarantined_df, invalid)


def test_load_graph_vertices(spark, data_dir, warehouse):
    specs = by("table_name", landed(data_dir, "table_specs"))
    vertices, null_key_seqs = [], set()
    for message in (m for m in readable_inserts(data_dir) if m["table_name"] in specs):
        columns, record = (
            specs[message["table_name"]]["column_specs"],
            message["record"],
        )
        key_columns = sorted(
            (c["pk_position"], c["name"]) for c in columns if c["pk_position"]
        )
        key = tuple(get_typed_value(record, name) for _, name in key_columns)
        if None in key:
            null_key_seqs.add((message["seq"],))
            continue
        properties = {c["name"]: record.get(c["name"]) for c in columns}
        properties = {
            name: value for name, value in properties.items() if value is not None
        }
        output = [
            message["table_name"],
            "|".join(key) if key else None,
            properties,
            len(properties),
        ]
        vertices.append({**message, "identity": key or message["seq"], "shown": output})
    expected = {
        v["seq"]: v["shown"]
        for v in newest(vertices, ["table_name", "identity"], "seq")
    }

    rows = records(exports.load_graph_vertices(spark, data_dir, warehouse.folder.uri))

    assert len(rows) == len(expected)
    for label, seq, key, properties, count in (row.values() for row in rows):
        assert [label, key, decode(properties), count] == expected[seq]
    assert_same_rows(warehouse.read("vertices_quarantine").select("seq"), null_key_seqs)


def test_publish_messages(spark, data_dir):
    runs = by("run_id", landed(data_dir, "sync_runs"))
    inserts = [m for m in readable_inserts(data_dir) if m["run_id"] in runs]

    rows = records(exports.publish_messages(spark, data_dir))

    assert sorted(row["seq"] for row in rows) == sorted(m["seq"] for m in inserts)
    messages = by("seq", inserts)
    for row in rows:
        message = messages[row["seq"]]
        value = decode(row["message_value"])
        run = runs[message["run_id"]]
        assert (row["topic"], row["message_key"]) == (message["table_name"], None)
        assert "\n" not in row["message_value"]
        assert row["member_count"] == len(value)
        assert datetime.fromisoformat(value.pop("_sync_time")) == run["sync_time"]
        lineage = {"_row_id": message["row_id"], "_parent_id": message["parent_id"]}
        assert value == message["record"] | lineage | {
            "_source_name": run["source_name"]
        }


def test_pack_delivery_batches(spark, data_dir, tmp_path):
    def serialize_record(message):
        members = removed(message["payload"])[1:-1]
        return (
            "{"
            + members
            + "," * bool(members)
            + f'"_table_name":"{message["table_name"]}"}}'
        )

    limits = DeliveryLimits(record_bytes=330, batch_records=5, batch_bytes=1300)
    expected = {m["seq"]: serialize_record(m) for m in readable_inserts(data_dir)}

    rows = records(
        exports.pack_delivery_batches(spark, data_dir, str(tmp_path / "out"), limits)
    )

    written_df = spark.read.parquet(str(tmp_path / "out")).select("seq", "record")
    assert_same_rows(written_df, expected.items())
    batches = defaultdict(list)
    for row in rows:
        assert row["record_bytes"] == len(expected[row["seq"]].encode())
        assert (
            row["rejected"] == (row["record_bytes"] > 330) == (row["batch_id"] is None)
        )
        batches[row["batch_id"]].append(row["record_bytes"])
    assert batches.pop(None)
    assert all(len(sizes) <= 5 and sum(sizes) <= 1300 for sizes in batches.values())
    underfilled = [
        sizes
        for sizes in batches.values()
        if len(sizes) < 5 and sum(sizes) + 330 <= 1300
    ]
    assert len(underfilled) <= len(
        list((tmp_path / "out" / "rejected=false").glob("*.parquet"))
    )


def test_export_parquet_lake(spark, data_dir, tmp_path):
    runs = by("run_id", landed(data_dir, "sync_runs"))
    specs = by("table_name", landed(data_dir, "table_specs"))
    partitions = defaultdict(list)
    for m in readable_inserts(data_dir):
        if m["table_name"] in specs and m["run_id"] in runs:
            date_path = runs[m["run_id"]]["sync_time"].strftime(
                "year=%Y/month=%m/day=%d"
            )
            partitions[f"{m['table_name']}/{date_path}", m["table_name"]].append(
                m["seq"]
            )
    expected = [
        (*partition, len(seqs), min(seqs), max(seqs))
        for partition, seqs in partitions.items()
    ]
    expected += [
        (name, name, 0, None, None) for name in set(specs) - {n for _, n in partitions}
    ]

    rows = records(
        exports.export_parquet_lake(spark, data_dir, str(tmp_path), max_file_rows=100)
    )

    for row in rows:
        files = list(Path(tmp_path, "lake", row["folder"]).glob("*.parquet"))
        assert row.pop("files") == len(files) > 0
        columns = {
            column["name"] for column in specs[row["table_name"]]["column_specs"]
        }
        for file in map(pq.ParquetFile, files):
            assert file.metadata.num_rows <= 100
            assert columns <= set(file.schema_arrow.names)
    assert_same_rows(rows, expected)
    insert_seqs = {
        m["seq"] for m in landed(data_dir, "sync_messages") if m["kind"] == "insert"
    }
    quarantined_df = Warehouse(spark, str(tmp_path / "log")).read("messages_quarantine")
    assert {row["seq"] for row in records(quarantined_df)} == insert_seqs.difference(
        *partitions.values()
    )


def test_clustered_files_are_sorted(spark, data_dir, tmp_path):
    for row in records(exports.write_clustered(spark, data_dir, str(tmp_path))):
        partition_dir = (
            tmp_path
            / "clustered"
            / row["table_name"]
            / f"_partition={row['partition_key']}"
        )
        sort_columns = row["sort_columns"].replace("row_id", "_row_id").split(",")
        files = [
            pq.ParquetFile(path).read(sort_columns).to_pylist()
            for path in partition_dir.glob("*.parquet")
        ]
        assert sum(map(len, files)) == row["row_count"]
        for file_rows in files:
            keys = [
                [(r[name] is not None, r[name]) for name in sort_columns]
                for r in file_rows
            ]
            assert keys == sorted(keys)
