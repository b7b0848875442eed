"""Tests for Wu-Manber search and contamination detection against a brute-force sliding window."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from instep.llm import jobs
from instep.llm.decontamination import (
    ContaminationRule,
    drop_contaminated,
    find_contamination,
)
from instep.llm.wu_manber import WuManberMatcher
from tests.llm.prose import (
    DOCUMENT_SCHEMA,
    documents,
    tokenize_words,
    generate_text,
    add_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, frame, landed, get_physical_plan

ITEM_SCHEMA = "item_id long, text string"


def brute_force_contamination_report(
    docs: list[tuple], items: list[tuple]
) -> list[tuple]:
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        tokens = tokenize_words(text)
        for start in range(max(len(tokens) - 12, bool(tokens))):
            item_ids_by_ngram[tuple(tokens[start : start + 13])].add(item_id)
    lengths = set(map(len, item_ids_by_ngram))
    report = []
    for doc_id, text in docs:
        tokens = tokenize_words(text)
        hits = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(tokens) - length + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(tokens[start : start + length])
                ):
                    hits.update(range(start, start + length))
                    matched_ids |= item_ids
        sorted_ids = sorted(map(str, matched_ids - {None}))
        report.append(
            (
                doc_id,
                len(tokens),
                sorted_ids,
                len(hits),
                bool(hits) and 20 * len(hits) >= len(tokens),
            )
        )
    return report


@pytest.mark.parametrize(
    ("length", "alphabet"), [(1, 9), (2, 5), (5, 3), (13, 2), (13, 500)]
)
def test_wu_manber_matches_brute_force(length, alphabet):
    rng = np.random.default_rng(length)
    text = rng.integers(alphabet, size=3000)
    windows = np.lib.stride_tricks.sliding_window_view(text, length)
    random_patterns = rng.integers(alphabet, size=(4 * length**2, length))
    patterns = np.unique(
        np.concatenate([windows[[0, 127, 128, 129, -1]], random_patterns]), axis=0
    )

    starts, pattern_indices = WuManberMatcher(patterns).find(text)

    expected = np.argwhere((windows[:, None] == patterns).all(axis=2))
    assert (
        sorted(map(list, zip(starts, pattern_indices, strict=True)))
        == expected.tolist()
    )


@pytest.mark.parametrize(
    "rule", [ContaminationRule(), ContaminationRule(bytes_per_pass=200)]
)
def test_edge_cases_match_brute_force_in_single_and_multiple_passes(spark, rule):
    long_item = words(1, 30)
    window = generate_text(1, 13)
    items = [
        (2, " ".join(long_item)),
        (10, window),
        (10, window),
        (3, "Tiny ITEM"),
        (4, "Élan"),
    ]
    items += [(5, None), (6, "?!"), (None, "no name"), (7, "na " * 14)]
    docs = [
        (1, f"{window} {generate_text(2, 247)}"),
        (2, f"{window} {generate_text(2, 248)}"),
        (3, generate_text(1, 12)),
    ]
    docs += [
        (4, " ".join(long_item[12:])),
        (5, "élan, tiny_item; TINY\nitem"),
        (6, None),
        (7, ""),
    ]
    docs += [
        (None, "no name"),
        *[(8, "Élan")] * 2,
        (9, "na " * 500),
        (11, "tiny"),
        (12, "item"),
    ]
    docs += [(13, f"{generate_text(3, 200_000)} {' -- '.join(long_item)}")]

    report = find_contamination(
        frame(spark, DOCUMENT_SCHEMA, docs), frame(spark, ITEM_SCHEMA, items), rule
    )

    assert_same_rows(
        report.drop("spans"), brute_force_contamination_report(docs, items)
    )
    assert_same_rows(report.where("doc_id = 5").select("spans"), [([(1, 5)],)])


def test_drop_contaminated_keeps_clean_rows_and_all_columns(spark):
    docs = add_conflicting_columns(
        documents(spark, ["the leak", "clean", None]), "found", "n_hit"
    )

    clean_df = drop_contaminated(docs, frame(spark, ITEM_SCHEMA, [(1, "leak")]))

    assert clean_df.columns == docs.columns
    assert_same_rows(clean_df, [(1, "clean", *["mine"] * 3), (2, None, *["mine"] * 3)])


def test_handles_empty_benchmark_and_empty_corpus(spark):
    empty_benchmark = frame(spark, ITEM_SCHEMA, [])
    benchmark = frame(spark, ITEM_SCHEMA, [(1, "a")])

    report = find_contamination(documents(spark, ["a b"]), empty_benchmark)

    assert_same_rows(report, [(0, 2, [], [], 0, False)])
    assert find_contamination(documents(spark, []), benchmark).count() == 0


def test_job_matches_brute_force_without_shuffle(spark, corpus_dir):
    docs = [(row["doc_id"], row["text"]) for row in landed(corpus_dir, "documents")]
    items = [(row["item_id"], row["text"]) for row in landed(corpus_dir, "benchmark")]
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            is_contaminated,
        )
        for doc_id, n_words, ids, n_hit, is_contaminated in brute_force_contamination_report(
            docs, items
        )
    ]

    report = jobs.report_contamination(spark, corpus_dir)

    assert "Exchange" not in get_physical_plan(report)
    assert_same_rows(report, expected)
