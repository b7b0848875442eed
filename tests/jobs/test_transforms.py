"""Test transform jobs that have no SQL reference against pure Python."""

import json
import re
from datetime import UTC, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from instep.functions import json_values
from instep.functions.times import utc
from instep.jobs import transforms
from tests.json_tokens import mask_matches, removed, replace_matches, sha256
from tests.plain import (
    UUID_PATTERN,
    is_sanitized_form,
    keys_of,
    lower,
    upper,
    without_nul,
)
from tests.support import (
    INVALID,
    assert_same_rows,
    decode,
    frame,
    landed,
    get_typed_value,
    records,
)

SENSITIVE_TAG_PATHS = [("owner",), ("deploy.example/last-applied",)]
FIRST_ALARM_PATH = ("monitoring", "alarms", 0)
ENV_VALUES_PATH = ("containers", "#", "env", "#", "value")


def machines(data_dir):
    return landed(data_dir, "instance_extracts")


def pair_with_input_rows(result, data_dir):
    """Pair each result row with its input row, asserting that no rows were dropped or added."""
    rows = sorted(records(result), key=lambda row: row["seq"])
    inputs = sorted(machines(data_dir), key=lambda row: row["seq"])
    assert [row["seq"] for row in rows] == [row["seq"] for row in inputs]
    return zip(rows, inputs)


def test_reshape_columns(spark, data_dir):
    start_time = datetime.now(UTC)
    rows = records(transforms.reshape_columns(spark, data_dir))

    assert all(
        start_time <= row.pop("processed_at") <= datetime.now(UTC) for row in rows
    )
    assert list(rows[0])[:5] == [
        "sync_time",
        "source_name",
        "response_id",
        "form_id",
        "opened_at",
    ]
    sync_metadata = (utc(2024, 6, 1, 12, 0, 0, 123456), "forms")
    retained_values = [
        list(row.values())[:5] for row in landed(data_dir, "form_responses")
    ]
    assert_same_rows(
        rows, [(*sync_metadata, *values, "web") for values in retained_values]
    )


def test_change_case(spark, data_dir):
    def build_expected_row(row):
        uppercased = map(upper, (row["note"], row["instance_type"]))
        return (row["seq"], *uppercased, lower(row["owner_email"]), lower(row["tags"]))

    assert_same_rows(
        transforms.change_case(spark, data_dir),
        map(build_expected_row, machines(data_dir)),
    )


def test_mask_json_paths(spark, data_dir):
    expected = [
        (
            r["seq"],
            mask_matches(r["tags"], *SENSITIVE_TAG_PATHS),
            mask_matches(r["details"], FIRST_ALARM_PATH, ENV_VALUES_PATH),
        )
        for r in machines(data_dir)
    ]
    assert_same_rows(transforms.mask_json_paths(spark, data_dir), expected)


def test_remove_json_paths(spark, data_dir):
    removed_paths = [
        ("booted",),
        FIRST_ALARM_PATH,
        ("monitoring", "alarms", 1),
        ENV_VALUES_PATH,
    ]
    expected = [
        (
            r["seq"],
            removed(r["tags"], *SENSITIVE_TAG_PATHS),
            removed(r["details"], *removed_paths),
        )
        for r in machines(data_dir)
    ]
    assert_same_rows(transforms.remove_json_paths(spark, data_dir), expected)


def test_mask_sensitive_columns(spark, data_dir):
    specs = {spec["table_name"]: spec for spec in landed(data_dir, "table_specs")}

    def mask_string(raw):
        return f'"Redacted | {sha256(json.loads(raw))}"' if raw.startswith('"') else raw

    def mask_json(raw):
        return raw if raw == "null" else f'{{"redacted":"{sha256(raw)}"}}'

    def build_expected_row(message):
        payload = message["payload"]
        spec = specs.get(message["table_name"], {})
        sensitive_columns = list(filter(None, spec.get("sensitive_columns") or []))
        types = {
            column["name"]: column["data_type"]
            for column in spec.get("column_specs", [])
        }
        for path in (tuple(entry.split(".")) for entry in sensitive_columns):
            mask_fn = {"utf8": mask_string, "json": mask_json}.get(types.get(path[0]))
            if len(path) == 1 and mask_fn:
                payload = replace_matches(payload, path, mask_fn)
            elif mask_fn is mask_json and path[0] not in sensitive_columns:
                payload = mask_matches(payload, path)
        return message["seq"], message["table_name"], payload

    inserts = [m for m in landed(data_dir, "sync_messages") if m["kind"] == "insert"]
    assert_same_rows(
        transforms.mask_sensitive_columns(spark, data_dir),
        map(build_expected_row, inserts),
    )


def test_change_case_json_paths(spark, data_dir):
    def clear_strings(text, paths):
        for path in paths:
            text = replace_matches(
                text, path, lambda raw: '""' if raw.startswith('"') else raw
            )
        return text

    mode_path = ("monitoring", "mode")
    conversions = [
        ("env", "tags", ("env",), lower),
        ("monitoring_mode", "details", mode_path, upper),
        ("first_alarm", "details", FIRST_ALARM_PATH, upper),
    ]
    for row, input_row in pair_with_input_rows(
        transforms.change_case_json_paths(spark, data_dir), data_dir
    ):
        for output_column, column, path, convert_case in conversions:
            expected = convert_case(get_typed_value(decode(input_row[column]), *path))
            assert (
                row[output_column]
                == get_typed_value(decode(row[column]), *path)
                == expected
            )
        for column, paths in (
            ("tags", [("env",)]),
            ("details", [mode_path, FIRST_ALARM_PATH]),
        ):
            assert clear_strings(row[column], paths) == clear_strings(
                input_row[column], paths
            )


def test_extracts_only_string_values_from_valid_json(spark, tmp_path):
    # Synthetic test documents; some are intentionally malformed.
    non_strings = ["1", "1.5", "1e999", "9" * 50, "true", "null", '["a"]', '{"a":"b"}']
    cases = {f'{{"env":{value}}}': None for value in non_strings} | {
        ' { "env" : " A " } ': " a ",
        '{"env":""}': "",
        '{"env":"12"}': "12",
        r'{"env":"É\"\u0000🙂"}': 'é"\0🙂',
        r'{"env":"\ud800"}': "?",
        '{"env":"A","env":"B"}': "b",
        '{"env":"A","env":1}': None,
        '{"x":' + "[" * 2000 + "]" * 2000 + ',"env":"DEEP"}': "deep",
        '{"Env":"A","x":{"env":"A"}}': None,
        '[{"env":"A"}]': None,
        '{"env":"A"': None,
        '{"env":"A"},"more"': None,
        '{"env":"A"}]': None,
        "null": None,
        "": None,
        None: None,
    }
    df = frame(spark, "seq long, tags string", [*enumerate(cases)] * 2)
    df.write.parquet(str(tmp_path / "instance_extracts.parquet"))

    result = transforms.change_case_json_paths(spark, str(tmp_path)).select(
        "seq", "env"
    )

    assert_same_rows(result, [*enumerate(cases.values())] * 2)


def test_string_extraction_uses_fallback_parser_only_when_spark_rejects_json(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        json_values, "parse_object", lambda _: F.expr("""map('env', '"split"')""")
    )
    df = frame(
        spark,
        "seq long, tags string",
        enumerate(['{"env":"A"}', "{}", '{"k":1,"k":2}']),
    )
    df.write.parquet(str(tmp_path / "instance_extracts.parquet"))

    result = transforms.change_case_json_paths(spark, str(tmp_path)).select(
        "seq", "env"
    )

    assert_same_rows(result, enumerate(["a", None, "split"]))


def test_flatten_json(spark, data_dir, warehouse):
    schema_fields = {
        "core_count",
        "cpu_credits",
        "disk_optimized",
        "host_id",
        "image_id",
        "monitoring",
    }
    result = transforms.flatten_json(spark, data_dir, warehouse.folder.uri)

    for row, input_row in pair_with_input_rows(result, data_dir):
        original = get_typed_value(decode(input_row["details"]), kind=dict) or {}
        snake_cased = {
            re.sub("([a-z0-9])([A-Z])", r"\1_\2", k).lower(): v
            for k, v in original.items()
        }
        details = (
            snake_cased
            if len(schema_fields & set(snake_cased))
            > len(schema_fields & set(original))
            else original
        )
        numbers = {
            key: value
            for key, value in details.items()
            if type(value) in (int, Decimal)
        }
        cores = int(numbers.get("core_count", 2**63))
        credits = numbers.get("cpu_credits")
        host_id = (get_typed_value(details, "host_id") or "").lower()

        assert row["details"] == input_row["details"]
        assert row["details__core_count"] == (
            cores if -(2**63) <= cores < 2**63 else None
        )
        assert row["details__cpu_credits"] == (
            None if credits is None else float(credits)
        )
        assert row["details__disk_optimized"] == get_typed_value(
            details, "disk_optimized", kind=bool
        )
        assert row["details__host_id"] == (
            host_id if UUID_PATTERN.fullmatch(host_id) else None
        )
        assert row["details__image_id"] == get_typed_value(details, "image_id")
        assert decode(row["details__monitoring"] or "null") == details.get("monitoring")
        assert row["details__monitoring"] != "null"

    non_null_rows = [r for r in machines(data_dir) if r["details"] is not None]
    non_object_seqs = [
        (r["seq"],) for r in non_null_rows if not isinstance(decode(r["details"]), dict)
    ]
    assert_same_rows(
        warehouse.read("unflattened_documents").select("seq"), non_object_seqs
    )


def parse_boot_time(text):
    """Select a timestamp format by regex, then parse and validate the value with `strptime`."""
    time_re, tz_re = r"\d\d:\d\d:\d\d", "[A-Z]{3,5}"
    formats = {
        rf"\d{{4}}-\d\d-\d\dT{time_re}(Z|[+-]\d\d:\d\d)": "%Y-%m-%dT%H:%M:%S%z",
        rf"\d{{4}}-\d\d-\d\dT{time_re}\.\d+(Z|[+-]\d\d:\d\d)": "%Y-%m-%dT%H:%M:%S.%f%z",
        rf"\d{{4}}-\d\d-\d\d {time_re}": "%Y-%m-%d %H:%M:%S",
        r"\d{4}-\d\d-\d\d": "%Y-%m-%d",
        rf"\d\d \w+ \d\d \d\d:\d\d {tz_re}": "%d %b %y %H:%M UTC",
        rf"\w+, \d\d-\w+-\d\d {time_re} {tz_re}": "%A, %d-%b-%y %H:%M:%S UTC",
        rf"\w+, \d\d \w+ \d{{4}} {time_re} {tz_re}": "%a, %d %b %Y %H:%M:%S UTC",
        rf"\w+, \d\d \w+ \d{{4}} {time_re} [+-]\d{{4}}": "%a, %d %b %Y %H:%M:%S %z",
        rf"\w+ \w+ \d\d {time_re} [+-]\d{{4}} \d{{4}}": "%a %b %d %H:%M:%S %z %Y",
        rf"\w+ \w+ [ \d]?\d {time_re} {tz_re} \d{{4}}": "%a %b %d %H:%M:%S UTC %Y",
        rf"\w+ \w+ [ \d]?\d {time_re} \d{{4}}": "%a %b %d %H:%M:%S %Y",
    }
    for pattern, fmt in formats.items():
        if re.fullmatch(pattern, text or ""):
            normalized = re.sub(r"(\.\d{6})\d+", r"\1", re.sub(tz_re, "UTC", text))
            try:
                parsed = datetime.strptime(normalized, fmt)
            except ValueError:
                return None
            return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)
    return None


def test_flatten_json_timestamps(spark, data_dir):
    def extract_boot_time(row):
        details = get_typed_value(decode(row["details"]), kind=dict) or {}
        return get_typed_value(
            {key.lower(): value for key, value in details.items()} | details, "booted"
        )

    raw_timestamps = [
        (row["seq"], extract_boot_time(row)) for row in machines(data_dir)
    ]
    expected = [(seq, text, parse_boot_time(text)) for seq, text in raw_timestamps]
    assert_same_rows(transforms.flatten_json_timestamps(spark, data_dir), expected)


def test_sanitize_json_keys(spark, data_dir):
    for row, input_row in pair_with_input_rows(
        transforms.sanitize_json_keys(spark, data_dir), data_dir
    ):
        for column, keys_column in (("tags", "tag_keys"), ("details", "detail_keys")):
            if decode(input_row[column]) is INVALID:
                assert (row[column], row[keys_column]) == (input_row[column], None)
            else:
                assert is_sanitized_form(decode(row[column]), decode(input_row[column]))
                assert row[keys_column] == ",".join(
                    sorted(keys_of(decode(row[column])))
                )


def test_strip_nul(spark, data_dir):
    for row, input_row in pair_with_input_rows(
        transforms.strip_nul(spark, data_dir), data_dir
    ):
        tags = without_nul(decode(input_row["tags"]))
        assert row["note"] == without_nul(input_row["note"])
        assert row["security_groups"] == without_nul(input_row["security_groups"])
        assert decode(row["tags"]) == tags
        assert tags is not INVALID or row["tags"] == input_row["tags"]
        assert row["tag_note"] == get_typed_value(tags, "note")
