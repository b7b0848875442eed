"""Tests for JSON parsing and editing. Malformed documents in this file are intentional."""

import json
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from instep.functions import json_paths, json_text, json_values
from instep.functions.batched import map_values
from instep.functions.json_paths import WILDCARD, PathEdit, parse_path
from instep.functions.times import utc
from instep.operators.masking import DEFAULT_MASK
from tests.json_tokens import mask_matches, removed
from tests.plain import is_sanitized_form, keys_of, without_nul
from tests.support import INVALID, decode, evaluate_expression

STRINGS = st.text('ab-"\\\0\n ,:]}é🙂', max_size=4)
VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats(-1e20, 1e20) | STRINGS,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.sampled_from("ab") | STRINGS, children, max_size=3),
    max_leaves=12,
)
DOCUMENTS = st.lists(
    st.builds(
        json.dumps,
        VALUES,
        indent=st.sampled_from([None, 1]),
        ensure_ascii=st.booleans(),
    ),
    min_size=40,
    max_size=40,
)
PARSER_LIMIT_CASES = {
    "deep": lambda: '[{"a":' * 6000 + "1" + "}]" * 6000,
    "long number": lambda: "7" * 5000,
    "long key": lambda: '{"' + "k" * 50_001 + '":1}',
    "long string": lambda: '"' + "s" * 20_000_001 + '"',
    "repeated key": lambda: '{"k":1,"k":2}',
    "rounded numbers": lambda: f"[1e400,{'1234567890' * 4},1.50]",
}


@given(DOCUMENTS)
def test_is_json_matches_python_on_truncated_and_padded_text(spark, documents):
    texts = [
        variant
        for text in documents
        for variant in (
            text,
            text[:-1],
            text[1:],
            text + "]",
            text + text,
            f"{text},{text}",
        )
    ]
    expected = [decode(text) is not INVALID for text in texts]
    assert evaluate_expression(spark, json_values.is_json, texts) == expected


@given(DOCUMENTS, st.sampled_from(["a", "0", "#", "#.a", "a.#.b", "#.#.0"]))
def test_masking_changes_only_matched_paths(spark, documents, path):
    edit = PathEdit(parse_path(path), DEFAULT_MASK.raw_value, shared=True)
    pattern = tuple("#" if step is WILDCARD else step for step in edit.path)
    results = evaluate_expression(
        spark, lambda text: json_paths.edit_paths(text, [edit]), documents
    )
    assert results == [mask_matches(text, pattern) for text in documents]


@given(DOCUMENTS)
def test_overlapping_removals_resolve_against_original_document(spark, documents):
    patterns = [("a",), ("a", "b"), (0,), (2,), ("#", "b"), ("b", "#"), ("a",)]
    paths = [
        tuple(WILDCARD if step == "#" else step for step in pattern)
        for pattern in patterns
    ]
    results = evaluate_expression(
        spark, lambda text: json_paths.remove_paths(text, paths), documents
    )
    assert results == [removed(text, *patterns) for text in documents]


@given(DOCUMENTS)
def test_document_transforms_match_reference(spark, documents):
    def apply_transforms(text):
        return F.struct(
            json_paths.sanitize_keys(text).alias("sanitized"),
            json_text.strip_nul_from_values(text).alias("stripped"),
            json_text.extract_nested_keys(text).alias("keys"),
            json_values.compact(text).alias("compact"),
        )

    for text, result in zip(
        documents, evaluate_expression(spark, apply_transforms, documents)
    ):
        assert is_sanitized_form(decode(result["sanitized"]), decode(text))
        assert decode(result["stripped"]) == without_nul(decode(text))
        assert result["keys"] == sorted(keys_of(decode(text)))
        assert result["compact"] == removed(text)


def test_large_and_deeply_nested_documents_are_fully_processed(spark):
    large_doc = json.dumps(
        {"a-b": "x\\ " * 400_000, "list": list(range(100_000)), "last key": "\0"}
    )
    nested_doc = '{"a-b": ' * 900 + "1" + "}" * 900

    def sanitize(text):
        return json_text.strip_nul_from_values(json_paths.sanitize_keys(text))

    results = evaluate_expression(spark, sanitize, [large_doc, nested_doc])

    assert list(decode(results[0]).values()) == list(
        without_nul(decode(large_doc)).values()
    )
    assert results[1] == '{"a_b":' * 900 + "1" + "}" * 900


@pytest.fixture(params=PARSER_LIMIT_CASES)
def awkward(request):
    return PARSER_LIMIT_CASES[request.param]()


def test_reads_masks_and_prunes_valid_json_beyond_spark_parser_limits(spark, awkward):
    mask = PathEdit(("owner",), lambda _: '"hidden"')

    def read_and_edit(text):
        members = json_values.parse_object(text)
        return F.array(
            json_values.read(members["owner"]),
            json_values.read(members["x"], (), "json"),
            json_paths.edit_paths(text, [mask]),
            json_paths.remove_paths(text, [("owner",)]),
        )

    valid = f'{{"x": {awkward}, "owner": "secret"}}'
    truncated = f'{{"x": {awkward}, "owner": "secret"'

    expected = [
        "secret",
        awkward,
        valid.replace("secret", "hidden"),
        f'{{"x":{awkward}}}',
    ]
    assert evaluate_expression(spark, read_and_edit, [valid, truncated]) == [
        expected,
        [None, None, truncated, truncated],
    ]


@given(DOCUMENTS)
def test_is_json_matches_python_when_spark_parser_fails(spark, documents):
    texts = [
        f'{{"k": 1, "k": {text[:index]}{replacement}{text[index + 1 :]}}}'
        for text in documents
        for index in (0, len(text) // 2, len(text) - 1, len(text))
        for replacement in ("", ",", ":", "]", "}", "[", "0")
    ]
    expected = [decode(text) is not INVALID for text in texts]
    assert evaluate_expression(spark, json_values.is_json, texts) == expected


def test_edits_every_occurrence_of_duplicate_key(spark):
    def apply_edits(text):
        masked = json_paths.edit_paths(text, [PathEdit(("a-", "b"), lambda _: "0")])
        pruned = json_paths.remove_paths(text, [("a-",)])
        return F.array(masked, pruned, json_paths.sanitize_keys(text))

    (results,) = evaluate_expression(
        spark, apply_edits, ['{"a-":{"b":1,"b":2},"a_":3,"a-":{"b":4}}']
    )

    assert results == [
        '{"a-":{"b":0,"b":0},"a_":3,"a-":{"b":0}}',
        '{"a_":3}',
        '{"a_":{"b":4}}',
    ]


def test_scanner_lists_only_members_that_may_match_path():
    text = r'{"x":"\"a\":1", "y":{"a":[1]}, "aa":2, "a":{"b":3}, "\u007a":4, "last":[]}'
    scanner = json_paths._JsonScanner(
        text, json_paths._compile_skip_pattern([("a", "b")])
    )

    assert list(scanner.children(0)) == ["a", "z"]


def test_skipping_unrelated_members_preserves_all_matches(spark):
    templates = [
        r'{"x":"\"a+\":{\"b\":[1]}", "y":{"a+":{"b":[1]}}, "a+":{"":{}, "b":[%s,1]}}',
        r'{"x":[[[["]"]]]], "\u0061+":{"\u0062":[%s]}, "aa":{"b":[1]}}',
        '{"a+":{"b":[%s]}, "x":-1.5e+3, "a+":{"b":[%s], "b":{"0":1}}, "a+":null}',
        '{"A+":{"b":[1]}}',
        '["a+", {"b":[1]}]',
        '{"a+":{"b":[1]}',
        "",
    ]
    edit = PathEdit(("a+", "b", 0), lambda _: "0")
    texts = [template.replace("%s", "[[[7]]]") for template in templates]

    results = evaluate_expression(
        spark, lambda text: json_paths.edit_paths(text, [edit]), [*texts, None]
    )

    assert results == [*(template.replace("%s", "0") for template in templates), None]


def test_is_json_rejects_trailing_text_that_mimics_end_marker(spark):
    texts = [
        '{"a":2},"end of document"',
        '{"a":2},"end of document"]',
        "1],[2",
        " {} ",
        None,
    ]

    assert evaluate_expression(spark, json_values.is_json, texts) == [
        False,
        False,
        False,
        True,
        False,
    ]


@given(DOCUMENTS, st.sampled_from([0, 30]))
def test_extracts_members_and_elements_at_any_nesting_depth(spark, documents, depth):
    values = ["[" * depth + text + "]" * depth for text in documents]

    def extract_children(text):
        return F.struct(json_values.members(text), json_values.elements(text, ["b"]))

    results = evaluate_expression(
        spark,
        extract_children,
        [f' {{"\\u0061" : {v} , "b":[{v}, 1]}} ' for v in values],
    )

    for value, (members, elements) in zip(
        values, map(dict.values, results), strict=True
    ):
        expected = None if value == "null" else value
        assert (members, elements) == (
            [("a", expected), ("b", f"[{value}, 1]")],
            [expected, "1"],
        )


def test_long_strings_with_escapes_are_fully_decoded(spark):
    texts = ["a" * offset + '🙂"\\é' * 40_000 for offset in range(4)] + [
        "\n" + "x" * 20_000_001
    ]

    assert (
        evaluate_expression(spark, json_values.read, list(map(json.dumps, texts)))
        == texts
    )


def test_extracted_value_can_be_passed_to_python_udf(spark):
    def get_length(text):
        return map_values(
            len, "int", json_values.read(json_values.parse(text), ["a", 0, "b"])
        )

    assert evaluate_expression(spark, get_length, ['{"a": [{"b": "four"}]}']) == [4]


def test_numbers_are_truncated_without_precision_loss(spark):
    cases = {
        "3.99999999999999999999e0": 3,
        "-0.9": 0,
        "0e999999999999": 0,
        "1e400": None,
    }
    cases |= {"0.0012E+5": 120, "100": 100, '"4"': None}
    cases |= {f"{-(2**63)}.9": -(2**63), str(2**63): None}

    assert evaluate_expression(spark, json_values.truncated, list(cases)) == list(
        cases.values()
    )


def test_parse_path_splits_on_unescaped_dots():
    assert parse_path(r"a.0.#.b\.c\/d.\1.\#") == ("a", 0, WILDCARD, "b.c/d", "1", "#")


@pytest.mark.parametrize(
    ("data_type", "cases"),
    [
        ("utf8", {'"a"': "a", '""': "", "1": None, "true": None, "[]": None}),
        (
            "int64",
            {"-12": -12, '"12"': None, "1.0": None, "1e2": None, str(2**63): None},
        ),
        ("int8", {"127": 127, "128": None}),
        ("uint8", {"255": 255, "256": None, "-1": None}),
        (
            "uint64",
            {str(2**64 - 1): Decimal(2**64 - 1), str(2**64): None, "0": 0, "1.0": None},
        ),
        ("float64", {"1": 1.0, "1.5": 1.5, "1e2": 100.0, '"1"': None, "false": None}),
        ("decimal(5,2)", {"1.25": Decimal("1.25"), "10000": None}),
        ("bool", {"false": False, '"true"': None, "1": None}),
        ("json", {'{"b": [1]}': '{"b":[1]}', '"a"': '"a"'}),
        (
            "timestamp",
            {'"2024-01-05T10:00:00+02:00"': utc(2024, 1, 5, 8), '"2024-01-05"': None},
        ),
        ("unix_time", {"86400": utc(1970, 1, 2), "1e3": None, str(2**62): None}),
        (
            "date",
            {'"2024-02-29"': date(2024, 2, 29), '"2023-02-29"': None, '"2024"': None},
        ),
        ("binary", {'"AP8="': b"\0\xff", '"*"': None}),
        ("list<int64>", {'[2, null, "3"]': [2, None, None], "[]": [], '"[1]"': None}),
        ("struct<a:int>", {'{"a": 1}': {"a": 1}, "[]": None}),
    ],
)
def test_values_are_read_without_coercion(spark, data_type, cases):
    documents = [f'{{"it\'s": {{"v.w": {value}}}}}' for value in [*cases, "null"]] + [
        "{}",
        None,
    ]

    def read_value(text):
        return json_values.read(json_values.parse(text), ["it's", "v.w"], data_type)

    assert evaluate_expression(spark, read_value, documents) == [
        *cases.values(),
        None,
        None,
        None,
    ]


def test_equivalent_values_share_a_canonical_form(spark):
    groups = [
        ["100", "100.0", "1e2"],
        ['"100"'],
        ["1e-30"],
        ["1" * 40],
        ["1" * 39 + "2"],
        ["0"],
        ['{"a":1,"b":"é"}', '{"b": "\\u00e9", "a": 1.0}'],
    ]

    def canonicalize(text):
        return json_values.canonicalize(json_values.parse(text))

    forms_by_group = [
        set(evaluate_expression(spark, canonicalize, group)) for group in groups
    ]
    assert all(len(forms) == 1 for forms in forms_by_group) and len(
        set.union(*forms_by_group)
    ) == len(groups)


def test_concat_objects_handles_empty_first_object(spark):
    def append_member(text):
        return json_text.concat_objects(text, F.lit('{"z":1}'))

    results = evaluate_expression(
        spark, append_member, ["{}", '{"a":{}}', '{"a":"}\\n{"}']
    )
    assert results == ['{"z":1}', '{"a":{},"z":1}', '{"a":"}\\n{","z":1}']
