"""Test multi-destination syncs against a sequential replay of the messages."""

import json
from collections import Counter

from instep.jobs import syncs
from tests.json_tokens import sha256
from tests.support import assert_same_rows, decode, landed, get_typed_value, records


def get_ordered_messages(data_dir):
    """Return deduplicated messages inner-joined to their runs, oldest first."""
    runs = {run["run_id"]: run for run in landed(data_dir, "sync_runs")}
    by_seq = {
        m["seq"]: m for m in landed(data_dir, "sync_messages") if m["run_id"] in runs
    }
    enriched = (
        m | runs[m["run_id"]] | {"record": decode(m["payload"])}
        for m in by_seq.values()
    )
    return sorted(enriched, key=lambda message: (message["sync_time"], message["seq"]))


def is_stale(data_dir, row):
    return any(
        run["completed"] and row["table_name"] in run["table_names"]
        for run in landed(data_dir, "sync_runs")
        if run["source_name"] == row["source_name"]
        and run["sync_time"] > row["sync_time"]
    )


def matches_filter_groups(record, groups):
    def matches_term(term):
        text = term and get_typed_value(record, term["column_name"])
        return text is not None and text == term["match_text"]

    return all(
        (any if group["joiner"] == "OR" else all)(map(matches_term, group["terms"]))
        for group in groups or []
        if group and group["terms"]
    )


def test_sync_deletes_to_destinations(spark, data_dir):
    expected = []
    for destination, prefix in (("internal", ""), ("shared", "inv_")):
        tables = {}
        for message in get_ordered_messages(data_dir):
            rows, record = (
                tables.setdefault(message["table_name"], {}),
                message["record"],
            )
            if message["kind"] == "delete":
                groups = message["where_groups"]
                for row_id in [
                    key
                    for key in rows
                    if matches_filter_groups(rows[key]["record"], groups)
                ]:
                    del rows[row_id]
            elif message["kind"] == "insert" and isinstance(record, dict):
                if prefix and get_typed_value(record, "arn") is not None:
                    record["arn"] = f"Redacted | {sha256(record['arn'])}"
                rows[message["row_id"]] = message
        expected += [
            (
                destination,
                prefix + name,
                row_id,
                *map(row.get, ["seq", "source_name", "sync_time"]),
            )
            + (get_typed_value(row["record"], "arn"),)
            for name, rows in tables.items()
            for row_id, row in rows.items()
            if row_id is not None and not (prefix and is_stale(data_dir, row))
        ]

    assert_same_rows(syncs.sync_deletes_to_destinations(spark, data_dir), expected)


def test_sync_document_and_graph_stores(spark, data_dir):
    specs = {spec["table_name"]: spec for spec in landed(data_dir, "table_specs")}

    def is_incremental(name):
        spec = specs.get(name)
        return bool(spec) and (
            spec["is_incremental"] or is_incremental(spec["parent_table"])
        )

    latest = {}
    for row in get_ordered_messages(data_dir):
        name = row["table_name"]
        if (
            row["kind"] == "insert"
            and name in specs
            and isinstance(row["record"], dict)
        ):
            columns = specs[name]["column_specs"]
            key = tuple(
                get_typed_value(row["record"], c["name"])
                for c in columns
                if c["pk_position"]
            )
            if None not in key:
                latest[name, key or row["seq"]] = row
    retained = (
        r
        for r in latest.values()
        if is_incremental(r["table_name"]) or not is_stale(data_dir, r)
    )
    retained_by_seq = {row["seq"]: row for row in retained}

    entries = records(syncs.sync_document_and_graph_stores(spark, data_dir))

    output_columns = ["table_name", "seq", "source_name", "sync_time"]
    stores = ["document", "search", "graph"]
    expected = [
        (store, *map(row.get, output_columns))
        for store in stores
        for row in retained_by_seq.values()
    ]
    assert_same_rows([list(entry.values())[:-1] for entry in entries], expected)
    for entry in entries:
        body, columns = (
            decode(entry["body"]),
            specs[entry["table_name"]]["column_specs"],
        )
        expected_body = {
            c["name"]: retained_by_seq[entry["seq"]]["record"].get(c["name"])
            for c in columns
        }
        if entry["store_name"] == "graph":
            expected_body = {
                name: value
                for name, value in expected_body.items()
                if value is not None
            }
        if entry["store_name"] == "search":
            json_columns = [c["name"] for c in columns if c["data_type"] == "json"]
            body |= {
                name: decode(body[name])
                for name in json_columns
                if expected_body[name] is not None
            }
        assert body == expected_body


def test_sync_destination_summaries(spark, data_dir, tmp_path):
    messages = [
        m for m in get_ordered_messages(data_dir) if m["table_name"] in m["table_names"]
    ]
    counts = Counter((message["run_id"], message["kind"]) for message in messages)
    runs = {
        run["run_id"]: run for run in landed(data_dir, "sync_runs") if run["completed"]
    }

    result = syncs.sync_destination_summaries(spark, data_dir, str(tmp_path))

    expected = []
    for run_id, run in runs.items():
        names = sorted(set(run["table_names"]) - {None})
        renamed = [
            f"inv_{name}" if name.startswith("cloud_") else name for name in names
        ]
        label = f"{run['sync_time']:%Y%m%d}-{run['sync_id']}"
        for shard in (1, 2):
            source = (
                run["source_name"],
                f"{run['source_name']}_{shard}_2",
                run["sync_time"],
            )
            expected.append(
                (run_id, shard, "plain", 2, run["sync_id"], *source, None, names)
            )
            expected.append(
                (run_id, shard, "snapshots", 2, run["sync_id"], *source, label, renamed)
            )
    assert_same_rows(result.drop("resources", "errors"), expected)
    totals_df = result.groupBy("run_id", "destination_name").sum("resources", "errors")
    expected_totals = [
        (run_id, counts[run_id, "insert"], counts[run_id, "error"]) for run_id in runs
    ]
    assert_same_rows(totals_df.drop("destination_name"), expected_totals * 2)
    logs = (
        path.read_text().splitlines()
        for path in tmp_path.glob("plain/summary_log/*.json")
    )
    assert sorted(json.loads(line)["run_id"] for log in logs for line in log) == sorted(
        [*runs] * 2
    )
