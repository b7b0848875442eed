"""Tests for exact deduplication with the persistent digest index."""

from importlib.resources import files

import pyarrow.parquet as pq
import pytest

from instep.llm import jobs
from instep.llm.exact_dedup import DigestIndex, drop_exact_duplicates
from tests.llm.prose import (
    DOCUMENT_SCHEMA,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, frame, get_physical_plan, run_sql


@pytest.fixture
def index(spark, tmp_path):
    return DigestIndex(spark, str(tmp_path / "index"), buckets=3)


def test_normalization_only_collapses_ascii_whitespace(spark, index):
    long_text = generate_text(0, 200_000)
    texts = [
        "a b",
        "a \t\r\n\v\fb",
        "a\nb",
        " a b",
        "a\xa0b",
        "A b",
        None,
        "",
        long_text,
        long_text + "!",
    ]

    decisions = index.add(documents(spark, texts))

    expected_keep_ids = [0, 0, 0, 3, 4, 5, 6, 6, 8, 9]
    assert_same_rows(
        decisions.select("doc_id", "keep_id"), enumerate(expected_keep_ids)
    )


def test_incremental_load_deduplicates_across_batches_and_is_idempotent(
    spark, index, tmp_path
):
    index.add(frame(spark, DOCUMENT_SCHEMA, [(10, "old"), (11, "old")]))
    for table in spark.catalog.listTables(pattern="digest_index_*"):
        spark.sql(f"DROP TABLE {table.name}")
    reopened_index = DigestIndex(spark, str(tmp_path / "index"), buckets=7)
    second_batch = frame(spark, DOCUMENT_SCHEMA, [(1, "old"), (3, "new"), (2, "new")])

    for _ in range(2):
        decisions = reopened_index.add(second_batch).drop("digest")
        assert_same_rows(decisions, [(1, 10, False), (2, 2, True), (3, 2, False)])
    assert (reopened_index.buckets, reopened_index.entries().count()) == (3, 2)


def test_index_is_bucketed_sorted_and_not_shuffled_in_joins(spark, index, tmp_path):
    index.add(documents(spark, map(str, range(100))))
    batch = spark.range(5).selectExpr("unhex(sha2(string(id), 256)) AS digest")

    digests_by_file = [
        pq.read_table(path)["digest"].to_pylist()
        for path in tmp_path.rglob("*.parquet")
    ]
    plan_tree = get_physical_plan(index.unseen(batch)).partition("\n\n")[0]

    assert len(digests_by_file) == 3 and all(
        digests == sorted(digests) for digests in digests_by_file
    )
    assert "SortMergeJoin LeftAnti" in plan_tree and plan_tree.count("Exchange") == 1


def test_drop_exact_duplicates_keeps_one_row_per_id_and_all_columns(spark, index):
    rows = [(2, "a"), (2, "a"), (3, "a"), (None, "a"), (4, None), (5, "")]
    docs = add_conflicting_columns(
        frame(spark, DOCUMENT_SCHEMA, rows), "digest", "kept", "dropped_id"
    )

    deduped_df = drop_exact_duplicates(docs, index)

    assert deduped_df.columns == docs.columns
    assert_same_rows(
        deduped_df,
        [(*row, *["mine"] * 4) for row in [(2, "a"), (None, "a"), (4, None)]],
    )


def test_empty_batch_is_noop(spark, index):
    assert index.add(documents(spark, [])).count() == index.entries().count() == 0


def test_job_matches_reference_sql(spark, corpus_dir):
    expected = run_sql(
        corpus_dir, (files("instep.llm") / "dedup_exact.sql").read_text()
    )

    result = jobs.dedup_exact(spark, corpus_dir)

    assert result.columns == expected.column_names
    assert_same_rows(result, expected.to_pylist())
