"""Tests for column-level and row-level transforms. All secrets in this file are fake."""

from datetime import date

import pyarrow as pa
import pytest

from instep.functions.times import utc
from instep.model import (
    PARENT_ID,
    ROW_ID,
    SOURCE_NAME,
    SYNC_TIME,
    ColumnSpec,
    TableSpec,
)
from instep.operators import casing, children, columns, masking, user_code
from instep.operators.conform import NameProfile, conform_names
from instep.operators.flatten import flatten_json
from instep.operators.lineage import SyncRun, stamp, with_sync_group
from instep.plans.steps import apply_steps, build_steps_from_settings
from tests.json_tokens import sha256
from tests.support import assert_same_rows, records, table

DOCUMENT = '{"disk":{"mounts":["/srv","/var"]},"owner":"marigold"}'
RUN = SyncRun("test", utc(2024, 11, 9, 18, 25, 3, 60))


@pytest.fixture
def sample(spark):
    types = {"id": "int64", "name": "utf8", "doc": "json", "labels": "list<utf8>"}
    return table(
        spark, types, [(1, "kiosk", DOCUMENT, [])], key=["id"], sensitive=["doc.owner"]
    )


def only(result, column_name):
    return records(result)[0][column_name]


@pytest.mark.parametrize(
    ("operator", "arguments", "complaint"),
    [
        (columns.remove_columns, [["id", "name", "doc", "labels"]], "no columns"),
        (columns.add_column, ["origin", ""], "needs a value"),
        (columns.add_column, ["name", "x"], "cannot add"),
        (columns.rename_column, ["name", "ID"], "colliding"),
        (columns.add_primary_keys, [["nope"]], "no column nope"),
        (columns.change_table_name, ["{{NAME}}_x"], "template"),
        (columns.drop_rows, [["labels"], "x"], "list column"),
        (columns.drop_rows, [["labels"]], "list column"),
        (masking.obfuscate_columns, [["id"]], "cannot mask"),
        (masking.obfuscate_columns, [["name.a"]], "not JSON"),
        (casing.uppercase, [["id"]], "not string or JSON"),
        (casing.lowercase, [["name.a"]], "not JSON"),
        (flatten_json, [{"doc": {"owner": "varchar"}}], "unknown type"),
        (flatten_json, [{"name": {"owner": "utf8"}}], "not JSON"),
        (conform_names, [NameProfile(max_bytes=0)], "colliding"),
    ],
)
def test_rejects_invalid_settings(sample, operator, arguments, complaint):
    with pytest.raises(ValueError, match=complaint):
        operator(sample, *arguments)


def test_removes_columns_and_json_paths_in_one_call(sample):
    result = columns.remove_columns(
        sample, ["name", "nope", "doc.disk.mounts.0", "doc.owner"]
    )

    assert_same_rows(result, [(1, '{"disk":{"mounts":["/var"]}}', [])])


def test_path_mask_hashes_raw_json_and_column_mask_takes_precedence(sample):
    mask = masking.MaskFormat("# ", "hash")

    path_masked = masking.obfuscate_columns(sample, ["name", "doc.disk.mounts.0"], mask)
    column_masked = masking.obfuscate_columns(sample, ["doc.disk", "doc"], mask)

    assert only(path_masked, "name") == "# " + sha256("kiosk")
    assert only(path_masked, "doc") == DOCUMENT.replace(
        '"/srv"', '"# ' + sha256('"/srv"') + '"'
    )
    assert only(column_masked, "doc") == f'{{"hash":"{sha256(DOCUMENT)}"}}'


def test_rename_column_preserves_primary_key_and_sensitive_metadata(sample):
    settings = [
        {"kind": "rename_column", "old": "doc", "new": "body"},
        {"kind": "rename_column", "old": "id", "new": "number"},
        {"kind": "obfuscate_sensitive_columns"},
        {"kind": "uppercase", "columns": ["name"], "skip_tables": ["t"]},
    ]

    result = apply_steps(sample, build_steps_from_settings(settings))

    assert result.spec.key == ("number",)
    assert "marigold" not in only(result, "body")
    assert only(result, "name") == "kiosk"


@pytest.mark.parametrize(
    ("data_type", "value", "text"),
    [
        ("timestamp", utc(2025, 6, 27, 10, 40, 35, 914), "2025-06-27T10:40:35.000914Z"),
        ("date", date(2025, 6, 7), "2025-06-07"),
        ("float64", 2.0, "2"),
        ("uint64_bits", -1, "18446744073709551615"),
        ("binary", b"\0\xff", "AP8="),
        ("mac", "AA:BB:CC:00:11:22", "aa:bb:cc:00:11:22"),
        ("inet", "192.0.2.1", "192.0.2.1/32"),
        ("json", '{ "a b": 1.50 }', '{"a b":1.50}'),
        ("struct<a:int>", (None,), '{"a":null}'),
    ],
)
def test_drop_rows_matches_on_string_representation(spark, data_type, value, text):
    input_table = table(spark, {"value": data_type}, [(value,), (None,)])

    assert_same_rows(columns.drop_rows(input_table, ["value"], text), [(None,)])


def test_lineage_columns_are_prepended_and_preserved_unless_overwritten(sample):
    with_lineage = stamp(sample, RUN)
    other_run = SyncRun("other")

    assert with_lineage.rows.columns == with_lineage.spec.names
    assert with_lineage.spec.names == [SYNC_TIME, SOURCE_NAME, *sample.spec.names]
    assert only(stamp(with_lineage, other_run), SYNC_TIME) == RUN.sync_time
    assert only(stamp(with_lineage, other_run, overwrite=True), SOURCE_NAME) == "other"


def test_sync_group_id_is_added_to_primary_key(sample):
    result = with_sync_group(
        stamp(sample, RUN), "{{SYNC_ID}}@{{HOUR}}{{MINUTE}}", "abc"
    )

    assert only(result, "_sync_group_id") == "abc@1825"
    assert result.spec.key == ("_sync_group_id", "id")


def test_flatten_json_uses_declared_fields(spark):
    field_types = {
        "keyA": "utf8",
        "key_a": "int64",
        "utf8": "utf8",
        "raw": "any",
        "at": "timestamp",
    }
    input_table = table(
        spark, {"c": "json", "d": "json"}, [('{"keyA":"x","key_a":2,"raw":[1]}', "[1]")]
    )
    column_specs = [
        ColumnSpec("c", "json", members=field_types),
        ColumnSpec("d", "json", members=["any"]),
    ]

    result = flatten_json(input_table.declare(columns=column_specs))

    added_columns = dict(list(records(result)[0].items())[2:])
    assert added_columns == {
        "c__at": None,
        "c__key_a": "x",
        "c__key_a_": 2,
        "c__raw": "[1]",
    }
    assert result.spec["c__raw"].data_type == "json"


def test_sensitive_field_is_masked_after_flattening(sample):
    flattened = flatten_json(sample, {"doc": {"owner": "utf8", "disk": "json"}})

    (row,) = records(masking.obfuscate_sensitive_columns(flattened))

    assert "marigold" not in str(row)
    assert row["doc__disk"] == '{"mounts":["/srv","/var"]}'


def test_child_tables_inherit_columns_and_reference_parent_id(spark):
    types = {ROW_ID: "uuid", "count": "int32", "parts": "json"}
    parent_table = table(spark, types, [("a", 25_000, '[{"n":7},3]'), ("b", 0, None)])
    child_spec = TableSpec("child", [ColumnSpec("n", "int64")])

    def generate_child_rows(count):
        return ({"n": n} for n in range(count))

    resolved = children.resolve_child_table(
        parent_table, child_spec, generate_child_rows, ["count"], inherit=["count"]
    )
    exploded = children.explode_child_table(parent_table, child_spec, "parts")

    assert (
        resolved.spec.names == ["count", PARENT_ID, "n"] and resolved.spec.parent == "t"
    )
    assert_same_rows(resolved, [(25_000, "a", n) for n in range(25_000)])
    assert_same_rows(exploded, [("a", 0, 7), ("a", 1, None)])


def test_transform_batches_infers_schema_without_reading_data(sample):
    def select_and_add_column(batch):
        return batch.select(["id", "doc"]).append_column(
            "n", pa.array([7] * len(batch), pa.int8())
        )

    unreadable_table = sample.where("raise_error('read') IS NULL")

    spec = user_code.transform_batches(unreadable_table, select_and_add_column).spec

    assert [(c.name, c.data_type) for c in spec.columns] == [
        ("id", "int64"),
        ("doc", "json"),
        ("n", "int8"),
    ]
    assert (spec.key, spec.sensitive) == (("id",), ("doc.owner",))
