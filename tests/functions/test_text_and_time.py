"""Tests for text, time, template and identifier expressions."""

import uuid

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from instep.functions import identifiers, templates, text, times
from instep.functions.times import utc
from tests.plain import fnv1a
from tests.support import evaluate_expression, session_setting


def test_case_conversion_preserves_length(spark):
    words = ["straße ﬁn é ᾳ ǆ", "İ ΟΔΟΣ", "plain", "", None]

    uppercased = evaluate_expression(
        spark, lambda word: text.convert_case(word, upper=True), words
    )
    lowercased = evaluate_expression(
        spark, lambda word: text.convert_case(word, upper=False), words
    )

    assert uppercased == ["STRAßE ﬁN É ᾼ Ǆ", "İ ΟΔΟΣ", "PLAIN", "", None]
    assert lowercased == ["straße ﬁn é ᾳ ǆ", "i οδοσ", "plain", "", None]


def test_converts_labels_to_snake_case(spark):
    cases = {
        "HTTPStatus": "http_status",
        "ipV4 Address": "ip_v4_address",
        " Rack  Total ": "rack_total",
        "Owner's E-mail": "owner_s_e_mail",
        "großeÄnderung": "große_änderung",
        "%": "",
    }
    assert evaluate_expression(spark, text.snake_case, list(cases)) == list(
        cases.values()
    )


def test_truncate_utf8_respects_character_boundaries(spark):
    words = ["abcde", "abcdef", "ab🙂", "a🙂b", "ééé"]
    assert evaluate_expression(spark, lambda w: text.truncate_utf8(w, 5), words) == [
        "abcde",
        "abcde",
        "ab",
        "a🙂",
        "éé",
    ]


def test_contains_term_matches_literally_and_ignores_only_ascii_case(spark):
    texts = ["A.K É!", "axk É", "a.k é", "a.\N{KELVIN SIGN} É", None]
    matches = evaluate_expression(
        spark, lambda t: text.contains_term(t, "a.k É"), texts
    )
    assert matches == [True, False, False, False, None]


def test_glob_treats_only_asterisk_as_wildcard():
    assert text.matches_glob("inv_a.b_users", ["nope", "inv_*_users"])
    assert not text.matches_glob("Cloud_x", ["cloud_*"])
    assert not text.matches_glob("ab", ["a?", "a[b]", "a"])


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_timestamp_formatting_and_parsing_ignore_session_time_zone(spark, zone):
    timestamps = [utc(2024, 3, 10, 2, 30, 0, 120000), utc(2024, 11, 3, 6, 5)]

    def format_timestamp(timestamp):
        rendered = templates.render(
            "{{YEAR}}/{{MONTH}}/{{DAY}} {{HOUR}}:{{MINUTE}}", timestamp
        )
        return F.array(
            times.format_rfc3339(timestamp),
            times.format_period_column(timestamp, "hour"),
            rendered,
        )

    with session_setting(spark, "spark.sql.session.timeZone", zone):
        formatted = evaluate_expression(
            spark, format_timestamp, timestamps, "timestamp"
        )
        timestamp_strings = [
            "2024-03-10 02:30:00",
            "Sun Mar 10 02:30:00 2024",
            "10 Mar 24 02:30 EST",
        ]
        parsed = evaluate_expression(spark, times.parse_timestamp, timestamp_strings)

    assert formatted == [
        ["2024-03-10T02:30:00.12Z", "2024-03-10-02", "2024/03/10 02:30"],
        ["2024-11-03T06:05:00Z", "2024-11-03-06", "2024/11/03 06:05"],
    ]
    assert parsed == [utc(2024, 3, 10, 2, 30)] * 3


def test_rejects_unknown_placeholders_and_time_grains(spark):
    with pytest.raises(ValueError, match="WEEK"):
        templates.render("{{WEEK}}", F.col("time"))
    with pytest.raises(ValueError, match="week"):
        times.format_period_column(F.col("time"), "week")


@given(st.lists(st.none() | st.text(), min_size=30))
def test_fnv1a_matches_reference_implementation(spark, texts):
    expected = [None if value is None else fnv1a(value) for value in texts]
    assert evaluate_expression(spark, identifiers.fnv1a_64, texts) == expected


def test_name_uuids_match_the_standard_library(spark):
    names = [bytes([n]) * n for n in range(40)]
    expected = [str(uuid.uuid5(uuid.UUID(int=0), name.decode())) for name in names]
    assert (
        evaluate_expression(spark, identifiers.name_uuid, names, "binary") == expected
    )


def test_content_uuid_distinguishes_nulls_field_boundaries_and_case(spark):
    pairs = [
        ("ab", ""),
        ("a", "b"),
        ("", "ab"),
        ("ab", None),
        (None, "ab"),
        ("Ab", ""),
        ("ab", ""),
    ]

    def compute_id(pair):
        return identifiers.content_uuid(pair["x"], pair["y"])

    ids = evaluate_expression(spark, compute_id, pairs, "struct<x:string,y:string>")

    assert ids[0] == ids[-1] and len(set(ids)) == len(pairs) - 1
    assert {uuid.UUID(value).version for value in ids} == {8}
