"""Tests for raking to target marginals and sampling at the calibrated rates."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from instep.llm import jobs
from instep.llm.mixing import (
    FixedShares,
    TemperatureShares,
    calibrate_sampling_rates,
    sample_to_target_mix,
    classify_topic_by_keywords,
)
from tests.llm.prose import add_conflicting_columns
from tests.support import (
    assert_same_rows,
    count_rows,
    evaluate_expression,
    frame,
    landed,
    records,
)

CELL_SCHEMA = "source string, lang string, topic string, n long"
SOURCE_DOCUMENT_SCHEMA = "doc_id long, text string, source string"
AVAILABLE_TOKENS = [
    ("web", "en", "news", 9000),
    ("web", "en", "law", 2000),
    ("web", "de", "news", 1000),
    ("books", "en", "law", 1000),
    ("books", "de", "news", 1500),
    ("books", None, "law", 500),
    (None, "de", "law", 1000),
]


def count_sampled_tokens(cells: list[dict], dimension: str) -> Counter:
    token_counts = Counter()
    for row in cells:
        token_counts[row["cell"][dimension]] += row["tokens"] * row["rate"]
    return token_counts


def test_raking_matches_all_target_marginals(spark):
    targets = {
        "source": FixedShares({"web": 0.5, "books": 0.4}),
        "lang": FixedShares({"en": 0.6}),
        "topic": TemperatureShares(0),
    }

    cells = records(
        calibrate_sampling_rates(
            frame(spark, CELL_SCHEMA, AVAILABLE_TOKENS), targets, 0.25, 1, F.col("n")
        )
    )

    expected = {
        "source": {"web": 2000, "books": 1600, None: 400},
        "lang": {"en": 2400, "de": 1400, None: 200},
        "topic": {"news": 2000, "law": 2000},
    }
    for dimension, marginals in expected.items():
        assert count_sampled_tokens(cells, dimension) == pytest.approx(
            marginals, rel=1e-4
        )


def test_undersized_source_is_fully_sampled_and_missing_sources_are_ignored(spark):
    targets = {"source": FixedShares({"web": 0.25, "books": 0.25, "absent": 0.5})}

    cells = records(
        calibrate_sampling_rates(
            frame(spark, CELL_SCHEMA, AVAILABLE_TOKENS), targets, 0.5, 1, F.col("n")
        )
    )

    assert count_sampled_tokens(cells, "source") == pytest.approx(
        {"web": 4000, "books": 3000, None: 0}
    )


def test_sample_matches_target_shares_regardless_of_partitioning(spark):
    rows = [
        (n, "word " * (1 + n % 7), "large" if n % 10 else "small")
        for n in range(10_000)
    ]
    docs = frame(spark, SOURCE_DOCUMENT_SCHEMA, rows)
    targets = {"source": TemperatureShares(0)}

    sample = records(sample_to_target_mix(docs, targets, size=0.5, max_rate=4))

    token_counts = Counter()
    for row in sample:
        token_counts[row["source"]] += row["n_tokens"]
    assert token_counts == pytest.approx({"large": 10_000, "small": 10_000}, rel=0.05)
    assert {row["copy"] for row in sample} == {0, 1, 2}
    assert count_rows(sample) == count_rows(
        sample_to_target_mix(docs.repartition(7), targets, size=0.5, max_rate=4)
    )


def test_handles_edge_case_rows_and_column_names(spark):
    rows = [
        (None, "a b", None),
        (1, None, "s"),
        (2, "x " * 300_000, "s"),
        (3, "", "silent"),
    ]
    docs = add_conflicting_columns(
        frame(spark, SOURCE_DOCUMENT_SCHEMA, rows + rows[:1]), "cell", "rate", "copy"
    )

    sample = sample_to_target_mix(
        docs, {"source": TemperatureShares(1), "odd.name": FixedShares({})}, size=1
    )

    expected = [(None, 2), (None, 2), (1, 0), (2, 300_000)]
    actual = sample.select("doc_id", "n_tokens", "cell", "rate", "copy")
    assert_same_rows(actual, [(*row, "mine", "mine", 0) for row in expected])


def test_empty_input_returns_no_rows(spark):
    assert (
        sample_to_target_mix(
            frame(spark, SOURCE_DOCUMENT_SCHEMA, []),
            {"source": TemperatureShares(0)},
            1,
        ).count()
        == 0
    )


def test_classifies_by_first_topic_with_whole_word_match(spark):
    topics = {"law": ["court", "a.b"], "sport": ["ball"], "none": []}
    texts = ["Ball in COURT", "ball!", "football axb", None]

    actual = evaluate_expression(
        spark, lambda text: classify_topic_by_keywords(text, topics, "other"), texts
    )

    assert actual == ["law", "sport", "other", "other"]


def test_job_samples_half_of_tokens_with_half_in_english(spark, corpus_dir):
    sample = records(jobs.mix_sources(spark, corpus_dir))

    total_tokens = sum(
        len(row["text"].split()) for row in landed(corpus_dir, "documents")
    )
    sampled_tokens = sum(row["n_tokens"] for row in sample)
    english_tokens = sum(row["n_tokens"] for row in sample if row["lang"] == "en")
    assert (
        sampled_tokens / total_tokens,
        english_tokens / sampled_tokens,
    ) == pytest.approx((0.5, 0.5), abs=0.08)
