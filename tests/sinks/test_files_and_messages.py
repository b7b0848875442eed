"""Tests for file, message and document sinks and their directory layouts."""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from instep.filesystem import HadoopDirectory
from instep.formats import Csv, JsonLines, Parquet
from instep.functions.times import utc
from instep.model import SYNC_TIME
from instep.sinks import layout
from instep.sinks.documents import build_search_documents, build_uuid_documents
from instep.sinks.files import (
    FileLake,
    escape_path_segment,
    write_files,
    write_into_folders,
)
from instep.sinks.layout import PARTITION, ClusteredStore, PartitionRule, SortRule
from instep.sinks.messages import table_to_messages
from instep.sinks.rolling import RollingHistoryStore
from instep.sources.files import read_files, read_folders
from instep.sources.topics import read_csv_topic, read_topic
from tests.sinks.all_types import all_types
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    records,
    session_setting,
    table,
)

SPECIAL_CHAR_TEXT = st.none() | st.text(' ,;"\\\r\n\t\0#N\ufeffé', max_size=5)
SYNC_TIMES = [utc(2021, 3, 5, 4, 1), utc(2021, 3, 5, 5), utc(2022, 1, 1)]


def make_timestamped_table(spark, **spec_options):
    rows = [(sync_time, -n) for n, sync_time in enumerate(SYNC_TIMES)]
    return table(
        spark,
        {SYNC_TIME: "timestamp", "n": "int32"},
        rows,
        "test_table",
        **spec_options,
    )


def list_data_folders(root):
    return sorted(str(path.parent.relative_to(root)) for path in root.rglob("part-*"))


@pytest.mark.parametrize(
    "file_format",
    [
        Parquet("zstd", "v2"),
        Csv(),
        Csv(";", header=False, gzip=True),
        JsonLines(gzip=True),
    ],
    ids=str,
)
def test_all_types_round_trip_through_each_file_format(spark, tmp_path, file_format):
    input_table = all_types(spark)

    write_files(input_table, str(tmp_path), file_format)

    assert all(
        path.name.endswith(file_format.extension) for path in tmp_path.glob("part-*")
    )
    assert_same_rows(
        read_files(spark, str(tmp_path), input_table.spec, file_format), input_table
    )


@given(st.lists(st.tuples(SPECIAL_CHAR_TEXT, SPECIAL_CHAR_TEXT), min_size=80))
def test_special_characters_round_trip_through_csv(spark, tmp_path_factory, pairs):
    input_table = table(spark, {"a": "utf8", "b": "utf8"}, pairs)
    output_dir = str(tmp_path_factory.mktemp("csv"))

    write_files(input_table, output_dir, Csv())

    assert_same_rows(read_files(spark, output_dir, input_table.spec, Csv()), pairs)


def test_csv_rejects_single_nullable_column_to_avoid_data_loss(spark, tmp_path):
    with pytest.raises(ValueError, match="blank line"):
        write_files(table(spark, {"a": "utf8"}, [(None,)]), str(tmp_path), Csv())


@pytest.mark.parametrize(
    ("template", "folders"),
    [
        ("{{TABLE}}/year={{YEAR}}", ["test_table/year=2021", "test_table/year=2022"]),
        (
            "{{FORMAT}}/{{TABLE_HYPHEN}}/{{SYNC_ID}}/{{MONTH}}{{DAY}}/{{HOUR}}.{{MINUTE}}",
            [
                f"json.gz/test-table/s/{time}"
                for time in ("0101/00.00", "0305/04.01", "0305/05.00")
            ],
        ),
        ("{{YEAR}}/{{TABLE}}", ["2021/test_table", "2022/test_table"]),
    ],
)
def test_layout_template_determines_output_paths(spark, tmp_path, template, folders):
    lake = FileLake(spark, str(tmp_path), template, JsonLines(gzip=True), sync_id="s")
    input_table = make_timestamped_table(spark)

    lake.append(input_table)

    stored = lake.read(input_table.spec)
    assert sorted(set(list_data_folders(tmp_path))) == folders
    assert {row["_folder"] for row in records(stored)} == set(folders)
    assert_same_rows(stored.select(*input_table.spec.names), input_table)


def test_files_rotate_at_row_or_byte_limit_unless_rotation_is_disabled(spark, tmp_path):
    coalesced_table = make_timestamped_table(spark).with_rows(
        make_timestamped_table(spark).rows.coalesce(1)
    )

    FileLake(spark, str(tmp_path), "rotated/{{TABLE}}", max_rows=1).append(
        coalesced_table
    )
    FileLake(spark, str(tmp_path), "sized/{{TABLE}}", max_bytes=60).append(
        coalesced_table
    )
    FileLake(spark, str(tmp_path), "single/{{TABLE}}", max_rows=None).append(
        make_timestamped_table(spark)
    )

    row_limit_dirs = ["rotated/test_table"] * 3
    byte_limit_dirs = ["sized/test_table"] * 3
    assert list_data_folders(tmp_path) == [
        *row_limit_dirs,
        "single/test_table",
        *byte_limit_dirs,
    ]


@pytest.mark.parametrize("write_empty", [False, True])
def test_empty_table_writes_schema_only_file_when_enabled(spark, tmp_path, write_empty):
    lake = FileLake(spark, str(tmp_path), "{{TABLE}}/{{YEAR}}", write_empty=write_empty)
    empty_table = make_timestamped_table(spark).where("false")

    lake.append(empty_table)

    schemas = [pq.read_schema(path).names for path in tmp_path.rglob("part-*")]
    assert schemas == ([empty_table.spec.names] if write_empty else [])
    assert lake.read(empty_table.spec).rows.isEmpty()


@pytest.mark.parametrize(
    ("template", "complaint"),
    [
        ("{{TABLE}}/{{WEEK}}", "WEEK"),
        ("all", "name the table"),
        ("{{TABLE}}/{{DAY}}", "one file"),
    ],
)
def test_rejects_invalid_layout_templates(spark, template, complaint):
    with pytest.raises(ValueError, match=complaint):
        FileLake(spark, "nowhere", template, max_rows=None)


def test_retry_completes_partially_committed_load_without_duplicates(spark, tmp_path):
    input_table = table(spark, {"name": "utf8"}, zip(["a", "../b", "_c d", "a"]))
    conflicting_file = tmp_path / "a"

    def load():
        write_into_folders(
            input_table,
            str(tmp_path),
            escape_path_segment(F.col("name")),
            Parquet(),
            load_id="1",
        )

    conflicting_file.touch()
    with pytest.raises(PythonException):
        load()
    conflicting_file.unlink()
    load()
    load()
    load()

    stored = read_folders(spark, str(tmp_path), input_table.spec, Parquet())
    assert_same_rows(
        stored, [(row["name"], row["name"]) for row in records(input_table)]
    )


@pytest.mark.parametrize(
    ("grain", "period", "count"),
    [
        ("hour", "2021-03-05-04", 1),
        ("day", "2021-03-05", 2),
        ("month", "2022-01", 1),
        ("year", "2021", 2),
    ],
)
def test_time_partition_filter_prunes_other_partitions(
    spark, tmp_path, grain, period, count
):
    input_table = make_timestamped_table(spark)
    layout.append_time_partitioned(input_table, str(tmp_path), grain)

    stored_df = layout.read_partitions(spark, str(tmp_path), input_table.spec)
    partition_df = stored_df.where(F.col(PARTITION) == f"test_table-{period}")

    assert partition_df.count() == count
    assert "PartitionFilters: [isnotnull(_partition" in get_physical_plan(partition_df)


def test_sort_rule_overrides_sort_key_and_ambiguous_rules_are_rejected(spark, tmp_path):
    input_table = make_timestamped_table(spark, key=[SYNC_TIME])
    store = ClusteredStore(
        spark, str(tmp_path), sort_rules=[SortRule(["n"], tables=["test_*"])]
    )
    ambiguous_rules = [PartitionRule("day"), PartitionRule("year", tables=["*_table"])]

    store.append(input_table.with_rows(input_table.rows.coalesce(1)))

    (file,) = tmp_path.rglob("part-*")
    assert pq.ParquetFile(file).read()["n"].to_pylist() == [-2, -1, 0]
    with pytest.raises(ValueError, match="more than one rule"):
        ClusteredStore(spark, str(tmp_path), ambiguous_rules).check([input_table.spec])


@pytest.mark.parametrize("csv", [None, Csv()], ids=["json", "csv"])
def test_all_types_round_trip_through_topic(spark, csv):
    input_table = all_types(spark)
    messages_df = table_to_messages(input_table, csv).withColumn(
        "offset", F.xxhash64("value")
    )
    topics_df = messages_df.union(messages_df).union(
        messages_df.withColumn("topic", F.lit("other"))
    )

    result = (
        read_csv_topic(topics_df, input_table.spec, csv)
        if csv
        else read_topic(topics_df, input_table.spec)
    )

    assert_same_rows(result.select(*input_table.spec.names), input_table)


def test_keyless_rows_are_appended_to_daily_indexes_or_get_random_ids(spark, warehouse):
    for _ in range(2):
        warehouse.upsert(build_search_documents(make_timestamped_table(spark)))
    uuid_documents = build_uuid_documents(make_timestamped_table(spark))

    days = ["2021-03-05", "2021-03-05", "2022-01-01"] * 2
    indexed_df = warehouse.read("test_table").select("doc_id", "index_name")
    assert_same_rows(indexed_df, [(None, f"test_table-{day}") for day in days])
    assert len({row["doc_id"] for row in records(uuid_documents)}) == 3


def test_driver_filesystem_calls_do_not_grow_with_file_count(
    spark, tmp_path, monkeypatch
):
    calls, original_path = [], HadoopDirectory._path
    monkeypatch.setattr(
        HadoopDirectory,
        "_path",
        lambda *args: calls.append(args) or original_path(*args),
    )

    def count_driver_calls(num_files):
        calls.clear()
        input_table = table(spark, {"n": "int32"}, zip(range(num_files)))
        write_into_folders(
            input_table,
            str(tmp_path / str(num_files)),
            F.expr("string(n % 7)"),
            Parquet(),
            1,
        )
        assert len(list_data_folders(tmp_path / str(num_files))) == num_files
        return len(calls)

    assert count_driver_calls(30) == count_driver_calls(1) == count_driver_calls(0)


def test_clustered_files_have_disjoint_key_ranges(spark, tmp_path):
    input_table = table(spark, {"n": "int32"}, zip(range(900)), key=["n"])

    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        ClusteredStore(spark, str(tmp_path)).append(input_table)

    keys_per_file = sorted(
        pq.read_table(path)["n"].to_pylist() for path in tmp_path.rglob("part-*")
    )
    assert len(keys_per_file) > 1 and sum(keys_per_file, []) == list(range(900))


def test_rolling_history_deletes_own_expired_partitions_and_drops_their_late_rows(
    spark, tmp_path
):
    history = RollingHistoryStore(spark, str(tmp_path), "hour", timedelta(hours=1))
    input_table = make_timestamped_table(spark)
    history.append(input_table)
    retained_files = {
        path for path in tmp_path.rglob("part-*") if "05-04" not in path.parts[-3]
    }

    for now in (utc(2021, 3, 5, 6), utc(2021, 3, 5, 6, 59), utc(2020, 1, 1)):
        assert history.expire(now) == []
        history.append(input_table.where("n = 0"))

    assert set(tmp_path.rglob("part-*")) == retained_files and not list(
        tmp_path.rglob("*=2021-03-05-04")
    )
    assert_same_rows(history.read(input_table.spec).select("n"), zip([-1, -2]))


def test_expired_files_from_previous_run_are_hidden_and_reported_but_not_deleted(
    spark, tmp_path
):
    input_table = make_timestamped_table(spark)
    RollingHistoryStore(spark, str(tmp_path), "year").append(input_table)
    dirs_before = list_data_folders(tmp_path)
    reopened_store = RollingHistoryStore(spark, str(tmp_path), "year", timedelta())

    assert reopened_store.expire(utc(2022, 1, 1)) == [
        f"{tmp_path}/test_table/_partition=2021"
    ]

    assert list_data_folders(tmp_path) == dirs_before
    assert_same_rows(reopened_store.read(input_table.spec).select("n"), [(-2,)])
    with pytest.raises(ValueError, match="by time"):
        RollingHistoryStore(spark, str(tmp_path), None, timedelta(days=1))
