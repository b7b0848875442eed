"""Tests for removing boilerplate lines based on the number of distinct sites they appear on."""

from importlib.resources import files

import pytest

from instep.llm import jobs
from instep.llm.line_dedup import (
    merge_sketches,
    remove_boilerplate_lines,
    build_site_sketches,
    find_boilerplate_lines,
)
from tests.llm.prose import add_conflicting_columns
from tests.support import assert_same_rows, frame, run_sql

SOURCE_DOCUMENT_SCHEMA = "doc_id long, text string, source string"
LINE_SCHEMA = "line_hash long, site string"


def test_removes_only_lines_meeting_distinct_site_threshold(spark):
    rows = [
        (1, "menu\nown\n\nlocal\nmenu", "a"),
        (2, " menu\t\r\nlocal\n", "b"),
        (2, " menu\t\r\nlocal\n", "b"),
        (3, "menu", "c"),
        (4, "local\n\nMenu", None),
        (None, "menu\nfirst", "a"),
        (None, "second\nmenu", "a"),
        (5, None, "c"),
        (6, "\n", "c"),
    ]
    docs = add_conflicting_columns(
        frame(spark, SOURCE_DOCUMENT_SCHEMA, rows), "site", "lines", "row", "n_lines"
    )

    cleaned = remove_boilerplate_lines(docs, min_sites=3)

    expected = [(1, "own\n\nlocal", 5, 2), *[(2, "local\n", 3, 1)] * 2, (3, "", 1, 1)]
    expected += [
        (4, "local\n\nMenu", 3, 0),
        (None, "first", 2, 1),
        (None, "second", 2, 1),
    ]
    assert_same_rows(cleaned, [*expected, (5, "", 0, 0), (6, "\n", 2, 0)])


def test_handles_document_with_many_lines(spark):
    unique_lines = [str(n) for n in range(40_000)]
    rows = [(1, "\nmenu\n".join(unique_lines), "a"), (2, "menu", "b")]

    cleaned = remove_boilerplate_lines(
        frame(spark, SOURCE_DOCUMENT_SCHEMA, rows), min_sites=2
    )

    assert_same_rows(
        cleaned, [(1, "\n".join(unique_lines), 79_999, 39_999), (2, "", 1, 1)]
    )


@pytest.mark.parametrize("precision", [6, 12])
def test_counts_near_threshold_are_exact_regardless_of_sketch_precision(
    spark, precision
):
    site_counts = [3, *range(990, 1011), 4000]
    lines = frame(
        spark,
        LINE_SCHEMA,
        [(n, f"{n}-{site}") for n in site_counts for site in range(n)],
    )

    boilerplate_df = find_boilerplate_lines(lines, 1000, precision)

    assert_same_rows(boilerplate_df, [(n,) for n in site_counts if n >= 1000])


def test_merges_sketches_from_two_crawls(spark):
    crawls = [(1, "a"), (1, "b"), (2, "a")], [(1, "b"), (1, "c"), (2, None)]

    merged = merge_sketches(
        *(build_site_sketches(frame(spark, LINE_SCHEMA, crawl)) for crawl in crawls)
    )

    assert_same_rows(
        merged.selectExpr("line_hash", "hll_sketch_estimate(sites)"), [(1, 3), (2, 1)]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        remove_boilerplate_lines(frame(spark, SOURCE_DOCUMENT_SCHEMA, [])).count() == 0
    )


def test_job_removes_line_in_five_sources_and_keeps_line_in_four(spark, tmp_path):
    rows = [(n, "licence\nquote", f"site{n}") for n in range(4)] + [
        (4, "licence\nown", "site4")
    ]
    frame(spark, SOURCE_DOCUMENT_SCHEMA, rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    cleaned = jobs.dedup_lines(spark, str(tmp_path))

    assert_same_rows(
        cleaned, [*((n, "quote", 2, 1) for n in range(4)), (4, "own", 2, 1)]
    )


def test_job_matches_reference_sql(spark, corpus_dir):
    expected = run_sql(
        corpus_dir, (files("instep.llm") / "dedup_lines.sql").read_text()
    )

    result = jobs.dedup_lines(spark, corpus_dir)

    assert result.columns == expected.column_names
    assert_same_rows(result, expected.to_pylist())
