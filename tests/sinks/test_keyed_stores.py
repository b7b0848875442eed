"""Write mode and migration tests shared by all keyed stores, plus store-specific tests."""

from dataclasses import replace

import duckdb
import pytest
from pyspark.sql import DataFrameWriter

from instep.functions.times import utc
from instep.model import ROW_ID, SOURCE_NAME, SYNC_TIME
from instep.operators.deletes import all_of
from instep.sinks.warehouse import Warehouse
from tests.support import assert_same_rows, get_physical_plan, table

T1 = utc(2024, 1, 1)
T2 = utc(2024, 1, 1, 0, 0, 0, 1)


@pytest.fixture
def bucketed(spark, tmp_path):
    return Warehouse(spark, str(tmp_path), buckets=4)


@pytest.fixture(params=["warehouse", "bucketed", "database"])
def store(request):
    return request.getfixturevalue(request.param)


def make_keyed_table(spark, *rows, value_column="v", **spec_options):
    return table(
        spark,
        {"k": "utf8", value_column: "int32"},
        rows,
        **({"key": ["k"]} | spec_options),
    )


def test_single_row_upsert_rewrites_one_bucket_and_no_op_writes_rewrite_none(
    spark, bucketed
):
    rows = [(str(n), n) for n in range(40)]
    bucketed.upsert(make_keyed_table(spark, *rows, (None, 1)))
    dirs_before = set(bucketed.folders("t"))

    bucketed.upsert(make_keyed_table(spark))
    bucketed.delete_records("t", [all_of(("v", -1))])
    assert (set(bucketed.folders("t")), bucketed.unused_folders("t")) == (
        dirs_before,
        [],
    )
    bucketed.upsert(make_keyed_table(spark, (None, 2)))

    dirs_after = set(bucketed.folders("t"))
    assert (len(dirs_after), len(dirs_after - dirs_before)) == (4, 1)
    assert bucketed.unused_folders("t") == list(dirs_before - dirs_after)
    assert_same_rows(spark.read.parquet(*dirs_after), [*rows, (None, 2)])


def test_bucket_is_split_when_it_exceeds_size_limit(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), bucket_bytes=100_000)
    large_table = make_keyed_table(spark).with_rows(
        spark.range(9000).selectExpr("md5(string(id)) k", "1 v")
    )
    warehouse.upsert(large_table)
    dirs_before = set(warehouse.folders("t"))

    warehouse.upsert(
        large_table.with_rows(spark.range(1).selectExpr("md5('7') k", "2 v"))
    )

    assert len(dirs_before) >= 4 and len(set(warehouse.folders("t")) - dirs_before) == 1
    assert_same_rows(warehouse.read("t").groupBy("v").count(), [(1, 8999), (2, 1)])


def test_upsert_moves_key_to_another_partition(spark, bucketed):
    bucketed.upsert(make_keyed_table(spark, ("a", 1), ("b", 1), partition_by=["v"]))

    bucketed.upsert(make_keyed_table(spark, ("a", 2), partition_by=["v"]))

    assert_same_rows(bucketed.read("t"), [("a", 2), ("b", 1)])


def test_tombstones_block_same_or_older_versions_until_purged(spark, warehouse):
    initial_table = make_keyed_table(spark, ("a", 2), ("b", 2), ("c", 2), version=["v"])
    updates = make_keyed_table(spark, ("a", 1), ("b", 2), ("c", 3), version=["v"])
    warehouse.upsert(initial_table)
    warehouse.delete_records("t", [])

    warehouse.upsert(updates)
    assert_same_rows(warehouse.read("t"), [("c", 3)])
    warehouse.forget_deleted("t")
    warehouse.upsert(updates)
    assert_same_rows(warehouse.read("t"), updates)


def test_path_unsafe_table_names_stay_inside_warehouse(spark, warehouse):
    for name in ("../up", "_hidden", "a b%2F*"):
        warehouse.upsert(make_keyed_table(spark, (name, 1), name=name))
        assert_same_rows(warehouse.read(name), [(name, 1)])

    assert set(warehouse.names()) == {"../up", "_hidden", "a b%2F*"}


def test_partition_values_round_trip_and_support_pruning(spark, warehouse):
    input_table = make_keyed_table(
        spark, *zip([None, "", "_", "007", "a/b=c"], range(5)), partition_by=["k"]
    )

    warehouse.upsert(input_table)

    assert_same_rows(warehouse.read("t"), input_table)
    assert "PartitionFilters: [" in get_physical_plan(
        warehouse.read("t").where("k = '007'")
    )


def test_detects_concurrent_state_write(warehouse):
    stale_state = warehouse.state("cursor")
    concurrent_state = warehouse.state("cursor")
    concurrent_state.save(1)

    with pytest.raises(FileExistsError):
        stale_state.save(2)
    assert warehouse.state("cursor").value == 1


def test_concurrent_upserts_preserve_both_writes(spark, warehouse, monkeypatch):
    original_parquet = DataFrameWriter.parquet
    pending_upserts = [make_keyed_table(spark, ("theirs", 1))]

    def write_with_concurrent_upsert(writer, path):
        original_parquet(writer, path)
        if pending_upserts:
            warehouse.upsert(pending_upserts.pop())

    monkeypatch.setattr(DataFrameWriter, "parquet", write_with_concurrent_upsert)

    warehouse.upsert(make_keyed_table(spark, ("mine", 2)))

    assert_same_rows(warehouse.read("t"), [("theirs", 1), ("mine", 2)])
