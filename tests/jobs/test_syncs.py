"""Test sync and maintenance jobs whose output is not fully specified, including reruns."""

from collections import defaultdict
from datetime import timedelta

import pytest

from instep.jobs import syncs, upkeep
from instep.sinks.warehouse import Warehouse
from tests.plain import UUID_PATTERN
from tests.support import assert_same_rows, count_rows, landed, newest, records


def test_union_of_shards_matches_unsharded_table(spark, data_dir):
    columns = ["arn", "seq", "source_name", "sync_time"]
    rows = [
        row
        for row in landed(data_dir, "instance_extracts")
        if None not in map(row.get, columns)
    ]
    runs = [run for run in landed(data_dir, "sync_runs") if run["completed"]]
    cutoffs = {
        r["source_name"]: r["sync_time"]
        for r in newest(runs, ["source_name"], "sync_time")
    }
    unsharded = [
        [row[name] for name in columns]
        for row in newest(
            sorted(rows, key=lambda row: row["seq"]), ["arn"], "sync_time"
        )
        if row["sync_time"] >= cutoffs.get(row["source_name"], row["sync_time"])
    ]

    result = syncs.sync_sharded(spark, data_dir)

    assert_same_rows(result.select(columns), unsharded)
    shards_by_account = defaultdict(set)
    for row in records(result):
        shard = (row["shard_time"] - row["sync_time"]) // timedelta(seconds=1)
        assert row["shard_source"] == f"{row['source_name']}_{shard}_4"
        shards_by_account[row["account_id"]].add(shard)
    assert all(
        len(shards) == 1 and shards <= {1, 2, 3, 4}
        for shards in shards_by_account.values()
    )


@pytest.mark.parametrize("number", [0, 5])
def test_rejects_out_of_range_shard_number(spark, number):
    with pytest.raises(ValueError, match="not one of 1 to 4"):
        syncs.sync_sharded(spark, "nowhere", shard_number=number)


@pytest.mark.parametrize(
    ("rows", "machines", "merged"), [(60, 5, 5), (60, 50, 60), (0, 1, 0)]
)
def test_fan_out_deduplicates_up_front_when_duplicate_ratio_is_high(
    spark, tmp_path, monkeypatch, rows, machines, merged
):
    metadata_exprs = ["'a' AS source_name", "timestamp(0) AS sync_time"]
    extracts_df = spark.range(rows).selectExpr(
        "id AS seq", f"string(id % {machines}) AS arn", *metadata_exprs
    )
    extracts_df.write.parquet(str(tmp_path / "instance_extracts.parquet"))
    runs_df = spark.range(1).selectExpr(*metadata_exprs, "true AS completed")
    runs_df.write.parquet(str(tmp_path / "sync_runs.parquet"))
    upserted, original_upsert = [], Warehouse.upsert

    def upsert_spy(warehouse, table, **options):
        upserted.append(table)
        original_upsert(warehouse, table, **options)

    monkeypatch.setattr(Warehouse, "upsert", upsert_spy)

    result = syncs.sync_fan_out(spark, str(tmp_path)).select("destination", "seq")

    assert [table.rows.count() for table in upserted if table.name == "instances"] == [
        merged
    ] * 2
    latest_rows = [
        (name, seq) for name in ("latest", "live") for seq in range(rows)[-machines:]
    ]
    assert_same_rows(result, [*(("archive", seq) for seq in range(rows)), *latest_rows])


def test_transformed_sync_stores_no_plaintext_emails(spark, built_dir, warehouse):
    syncs.sync_instances_transformed(spark, built_dir, warehouse.folder.uri)

    for name in ("instances", "instances_quarantine"):
        rows = records(warehouse.read(name))
        assert rows and "user_data" not in rows[0]
        assert all(
            (row["owner_email"] or "Redacted | ").startswith("Redacted | ")
            for row in rows
        )


def test_upsert_by_row_id(spark, data_dir):
    key = ["account_id", "region", "instance_id"]
    columns = [*key, "seq", "arn", "source_name", "state_name"]
    latest_rows = newest(landed(data_dir, "instance_extracts"), key, "seq")

    rows = records(upkeep.upsert_by_row_id(spark, data_dir))

    row_ids = {row.pop("row_id") for row in rows}
    assert len(row_ids) == len(rows) and all(map(UUID_PATTERN.fullmatch, row_ids))
    assert_same_rows(rows, [[row[name] for name in columns] for row in latest_rows])


def test_assign_row_ids(spark, data_dir):
    inputs = landed(data_dir, "form_responses")

    result = upkeep.assign_row_ids(spark, data_dir)

    rows = records(result)
    assert all(
        UUID_PATTERN.fullmatch(r["random_id"])
        and UUID_PATTERN.fullmatch(r["content_id"])
        for r in rows
    )
    assert len({row["random_id"] for row in rows}) == len(rows) == len(inputs)
    assert len({row["content_id"] for row in rows}) == len(count_rows(inputs))
    assert_same_rows(result, rows)
    rerun_result = upkeep.assign_row_ids(spark, data_dir)
    assert_same_rows(rerun_result.drop("random_id"), result.drop("random_id"))
