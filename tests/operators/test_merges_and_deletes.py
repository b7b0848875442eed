"""Tests for merge, delete and search operators against pure-Python reference implementations."""

import json
import random
from datetime import timedelta
from itertools import groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from instep.functions.times import utc
from instep.jobs.datasets import MESSAGES
from instep.model import (
    PARENT_ID,
    ROW_ID,
    SOURCE_NAME,
    SYNC_TIME,
    ColumnSpec,
    TableSpec,
)
from instep.operators import history, merge, retention, search
from instep.operators.constraints import count_constraint_violations
from instep.operators.delete_log import apply_delete_log
from instep.operators.deletes import all_of, any_of, cascade_delete, delete_records
from instep.operators.records import to_records
from instep.operators.resources import ResourceView, estimate_resource_counts
from tests.support import assert_same_rows, count_rows, frame, records, table

T1, T2, T3 = (utc(2024, 1, day) for day in (1, 2, 3))
VERSIONS_BY_KEY = st.dictionaries(
    st.none() | st.integers(0, 20), st.integers(0, 2), min_size=8
)
SYNC_METADATA = st.tuples(
    st.sampled_from(["a", "b", None]), st.sampled_from([T1, T2, T3, None])
)
SYNC_METADATA_BY_KEY = st.dictionaries(st.integers(0, 60), SYNC_METADATA, min_size=30)


@given(VERSIONS_BY_KEY, VERSIONS_BY_KEY)
def test_upsert_keeps_newer_rows_and_columns_missing_from_batch(spark, old, new):
    existing_rows = [(key, version, "old", "kept") for key, version in old.items()]
    batch_rows = [(key, version, None) for key, version in new.items()]
    expected = {row[0]: row for row in existing_rows}
    for key, version, value in batch_rows:
        if version >= old.get(key, 0):
            expected[key] = (key, version, value, "kept" if key in old else None)

    ddl = "k int, v int, value string"
    input_dfs = frame(spark, f"{ddl}, extra string", existing_rows), frame(
        spark, ddl, batch_rows * 2
    )

    assert_same_rows(merge.upsert(*input_dfs, ["k"], ["v"]), expected.values())


def test_deduplication_without_ordering_is_independent_of_partitioning(spark):
    df = spark.range(200).selectExpr("id % 5 AS k", "map('n', id) AS m")

    assert count_rows(merge.latest(df.repartition(7), ["k"])) == count_rows(
        merge.latest(df, ["k"])
    )


def test_delete_stale_removes_only_strictly_older_rows_from_same_source(spark):
    expected = [("a", T2), ("a", T3), ("b", T1), ("a", None), (None, T1)]
    ddl = f"{SOURCE_NAME} string, {SYNC_TIME} timestamp"
    df = frame(spark, ddl, [("a", T1), *expected])

    assert_same_rows(retention.delete_stale(df, "a", T2), expected)
    assert_same_rows(
        retention.delete_stale_by_cutoffs(df, frame(spark, ddl, [("a", T2)])), expected
    )


@given(SYNC_METADATA_BY_KEY, SYNC_METADATA_BY_KEY, st.sampled_from([[], [SYNC_TIME]]))
def test_upsert_with_tombstones_matches_upsert_then_delete_stale(
    spark, old, new, version_columns
):
    metadata_ddl = f"{SOURCE_NAME} string, {SYNC_TIME} timestamp"
    ddl = f"k int, {metadata_ddl}, value string"
    existing_df = frame(
        spark, f"{ddl}, extra int", [(k, *run, "old", k) for k, run in old.items()]
    )
    batch_df = frame(spark, ddl, [(k, *run, "new") for k, run in new.items()])
    cutoffs_df = frame(spark, metadata_ddl, [("a", T3)])

    merged_df = merge.upsert_with_tombstones(
        merge.mark_not_deleted(existing_df),
        batch_df,
        ["k"],
        version_columns,
        (),
        cutoffs_df,
    )

    expected_df = retention.delete_stale(
        merge.upsert(existing_df, batch_df, ["k"], version_columns), "a", T3
    )
    assert_same_rows(merged_df.where("NOT _deleted").drop("_deleted"), expected_df)


def test_expire_treats_null_sync_time_as_unix_epoch(spark):
    df = frame(spark, f"{SYNC_TIME} timestamp", [(T1,), (T2,), (None,)])

    assert_same_rows(retention.expire(df, timedelta(days=2), T3), [(T2,)])
    assert retention.expire(df, timedelta(days=365 * 60), T3).count() == 3


def test_predicate_groups_are_combined_with_and(spark):
    input_table = table(
        spark, {"a": "int32", "b": "utf8"}, [(1, "x"), (2, "x"), (2, "y"), (None, "x")]
    )

    remaining = delete_records(
        input_table, [any_of(("a", 2), ("a", None)), all_of(("b", "x")), any_of()]
    )

    assert_same_rows(remaining, [(1, "x"), (2, "y"), (None, "x")])
    assert delete_records(input_table, []).rows.isEmpty()


def test_cascade_delete_removes_grandchildren_and_keeps_existing_orphans(spark):
    child_types = {ROW_ID: "uuid", PARENT_ID: "uuid"}
    tables = [
        table(spark, {ROW_ID: "uuid", "n": "int32"}, [("a", 1), ("b", 2)], "top"),
        table(
            spark,
            child_types,
            [("b", "a"), ("c", "b"), ("d", "lost")],
            "middle",
            parent="top",
        ),
        table(
            spark,
            child_types,
            [("e", "b"), ("f", "a"), ("g", None)],
            "bottom",
            parent="middle",
        ),
    ]

    remaining, counts = cascade_delete(tables, {"top": [all_of(("n", 1))]})

    remaining_ids = [
        sorted(row[ROW_ID] for row in records(result_table))
        for result_table in remaining
    ]
    assert remaining_ids == [["b"], ["c", "d"], ["f", "g"]]
    assert_same_rows(counts, [("top", 1), ("middle", 1), ("bottom", 1)])


@pytest.mark.parametrize("max_alternatives", [1, 4, 256])
def test_apply_delete_log_matches_brute_force(spark, max_alternatives):
    rng = random.Random(7)

    def make_predicate():
        return rng.choice(["a", "b", "c", "nope", None]), rng.choice([*"123", None])

    def make_group():
        return rng.choice(["OR", "OR", "AND"]), [
            make_predicate() for _ in range(rng.randint(1, 4))
        ]

    def matches_all_groups(groups, row):
        return all(
            (any if operator == "OR" else all)(
                v is not None and row.get(c) == v for c, v in predicates
            )
            for operator, predicates in groups
        )

    rows = [
        (rng.choice("tu"), seq, {c: rng.choice([*"123", 1, None]) for c in "abc"})
        for seq in range(0, 600, 2)
    ]
    delete_log = [
        (rng.choice("tu"), seq, [make_group(), make_group(), make_group()])
        for seq in range(1, 600, 2)
    ]
    expected = [
        (seq,)
        for name, seq, row in rows
        if not any(
            name == t and delete_seq > seq and matches_all_groups(groups, row)
            for t, delete_seq, groups in delete_log
        )
    ]
    ddl = "table_name string, seq bigint"
    existing_df = frame(
        spark, f"{ddl}, payload string", [(t, s, json.dumps(r)) for t, s, r in rows]
    )
    deletes_df = frame(
        spark, f"{ddl}, where_groups {MESSAGES['where_groups'].spark_type}", delete_log
    )

    assert 50 < len(expected) < 250
    assert_same_rows(
        apply_delete_log(existing_df, deletes_df, max_alternatives).select("seq"),
        expected,
    )


@pytest.mark.parametrize(
    ("values", "null_aware", "expected"),
    [
        (["a"], True, ["b"]),
        (["a", None], True, []),
        ([], True, ["a", "b", None]),
        (["a", None], False, ["b", None]),
    ],
)
def test_filter_not_in_follows_sql_null_semantics(spark, values, null_aware, expected):
    df = frame(spark, "name string", [("a",), ("b",), (None,)])

    result = search.filter_not_in(
        df, "name", frame(spark, "v string", zip(values)), null_aware
    )

    assert_same_rows(result, zip(expected))


@pytest.mark.parametrize("hours", [1, 5, 10_000])
def test_state_periods_are_independent_of_time_bucket_size(spark, hours):
    states = random.Random(3).choices(["on", "on", "on", "off", None], k=120)
    observations = [
        ("k", T1 + timedelta(hours=n), state, n) for n, state in enumerate(states)
    ]
    expected = []
    for state, group in groupby(observations, lambda observation: observation[2]):
        times = [observation[1] for observation in group]
        replaced_at = (
            times[-1] + timedelta(hours=1) if times[-1] < observations[-1][1] else None
        )
        expected.append(("k", times[0], times[-1], replaced_at, state, len(times)))
    df = frame(
        spark, f"k string, {SYNC_TIME} timestamp, power string, seq int", observations
    )

    periods_df = history.build_state_periods(
        df, ["k"], ["power"], "seq", timedelta(hours=hours)
    )

    assert_same_rows(periods_df, expected)


def test_count_estimates_stay_accurate_beyond_sketch_size_and_ignore_duplicates(spark):
    df = spark.range(300_000).selectExpr("'t' AS table_name", "string(id) AS row_id")
    df = df.withColumn(SYNC_TIME, F.lit(T1))

    estimates_df = estimate_resource_counts(df).drop("inserts")

    assert all(abs(row["resources"] - 300_000) < 9_000 for row in records(estimates_df))
    assert_same_rows(
        estimate_resource_counts(df.union(df).repartition(5)).drop("inserts"),
        estimates_df,
    )


def test_resource_view_unions_eligible_typed_tables(spark):
    common_types = {
        ROW_ID: "uuid",
        SOURCE_NAME: "utf8",
        SYNC_TIME: "timestamp",
        "account_id": "utf8",
    }
    row = ("r", "s", T1, "1")
    tables = [
        table(
            spark,
            common_types | {"arn": "utf8", "region": "utf8"},
            [(*row, "a", None)],
            "x_a",
        ),
        table(
            spark,
            common_types | {"arn": "utf8", "size": "int64"},
            [(*row, "b", 3)],
            "x_b",
        ),
        table(spark, common_types, [row], "x_c"),
    ]

    ResourceView("stacked", ["x_*"], extra_columns=["size"]).create(tables)

    view_df = spark.sql("SELECT table_name, arn, region, tags, size FROM stacked")
    assert_same_rows(
        view_df, [("x_a", "a", None, "{}", None), ("x_b", "b", "unavailable", "{}", 3)]
    )
    with pytest.raises(ValueError, match="no table"):
        ResourceView("none", ["x_c"]).create(tables)


def test_resource_view_returns_plain_strings_when_column_types_conflict(spark):
    specs = [
        TableSpec(
            name,
            [ColumnSpec("account_id", data_type), *map(ColumnSpec, ["arn", "tags"])],
        )
        for name, data_type in (("a", "utf8"), ("b", "int64"))
    ]
    payloads = {"a": '{"account_id":"001","tags":{"n":1e400}}', "b": '{"account_id":7}'}
    ddl = f"table_name string, payload string, row_id int, {SOURCE_NAME} int, {SYNC_TIME} int"
    records_df = frame(
        spark, ddl, [(*payload, 0, 0, 0) for payload in payloads.items()]
    )

    view_df = ResourceView("mixed", ["*"]).create_from_records(records_df, specs)

    assert_same_rows(
        view_df.select("account_id", "tags"), [("001", '{"n":1e400}'), (None, None)]
    )


def test_counts_constraint_violations_in_typed_table_converted_to_records(spark):
    rows = [(1, "a", "{"), (2, "a", "[]"), (3, None, None)]
    typed_table = table(
        spark, {"_seq": "int64", "id": "utf8", "doc": "json"}, rows, key=["id"]
    )

    violations_df = count_constraint_violations(
        to_records([typed_table]), [typed_table.spec]
    )

    assert_same_rows(
        violations_df, [("t", "primary_key", "id", 2), ("t", "not_null", "id", 1)]
    )
