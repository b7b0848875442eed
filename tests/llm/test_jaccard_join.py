"""Tests for the MinHash similarity join against brute-force comparison of all n-gram set pairs."""

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from instep.llm import jobs
from instep.llm.jaccard_join import JaccardJoin, SimilarityConfig, drop_near_duplicates
from instep.llm.minhash import Banding, build_ngram_sets
from tests.llm.prose import (
    DOCUMENT_SCHEMA,
    documents,
    tokenize_words,
    generate_text,
    add_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, frame, landed, records


def find_similar_pairs(texts: dict[int, str | None]) -> dict[tuple[int, int], float]:
    ngram_sets = {}
    for doc_id, text in sorted(texts.items()):
        if tokens := tokenize_words((text or "").lower()):
            ngram_sets[doc_id] = {
                " ".join(tokens[i : i + 5]) for i in range(max(1, len(tokens) - 4))
            }
    pairs = {}
    for (left_id, left_set), (right_id, right_set) in combinations(
        ngram_sets.items(), 2
    ):
        overlap = len(left_set & right_set)
        if 5 * overlap >= 4 * (len(left_set) + len(right_set) - overlap):
            pairs[left_id, right_id] = overlap / (
                len(left_set) + len(right_set) - overlap
            )
    return pairs


def brute_force_clusters(texts: dict[int, str | None]) -> list[tuple[int, int, int]]:
    pairs = find_similar_pairs(texts)
    clusters = {doc_id: {doc_id} for doc_id in texts}
    for left_id, right_id in pairs:
        merged = clusters[left_id] | clusters[right_id]
        clusters.update(dict.fromkeys(merged, merged))
    degrees = Counter(doc_id for pair in pairs for doc_id in pair)
    return [(doc_id, min(clusters[doc_id]), degrees[doc_id]) for doc_id in texts]


def make_edge_case_texts() -> list[str | None]:
    rng = random.Random(0)
    near_duplicates = []
    chain_words = words(2, 200)
    for i in range(60):
        edited = words(1, 120)
        for position in rng.sample(range(120), rng.randint(0, 3)):
            edited[position] = f"edit{i}"
        near_duplicates.append(" ".join(edited))
    chain = [
        " ".join(chain_words[start : start + 100]) for start in (40, 0, 20, 50, 10, 30)
    ]
    at_threshold = generate_text(3, 84)
    below_threshold = generate_text(3, 83)
    edge_cases = [
        None,
        "",
        "?!",
        "?!",
        "two words",
        "Two, WORDS",
        "words two",
        "É b",
        "é b",
        "na " * 9,
    ]
    long_texts = [
        generate_text(4, 150_000),
        generate_text(4, 140_000),
        generate_text(4, 1000),
    ]
    return [
        *near_duplicates,
        *chain,
        generate_text(3, 104),
        at_threshold,
        below_threshold,
        *edge_cases,
        "na " * 99,
        *long_texts,
    ]


def test_banding_meets_target_recall():
    banding = Banding.for_recall(0.8, 0.9999, 192)

    assert banding == Banding(bands=31, rows=6)
    assert Banding(30, 6).recall(0.8) < 0.9999 <= banding.recall(0.8)
    with pytest.raises(ValueError, match="cannot reach"):
        Banding.for_recall(0.1, 0.9999, 8)


def test_band_collision_rate_matches_theory():
    texts = [generate_text(seed, count) for seed in range(1500) for count in (54, 44)]

    band_hashes = Banding(31, 6).hashes(build_ngram_sets(pa.array(texts), 5))

    collisions = band_hashes[::2] == band_hashes[1::2]
    assert collisions.mean() == pytest.approx(0.8**6, abs=0.01)
    assert collisions[:, :5].any(axis=1).mean() == pytest.approx(
        Banding(5, 6).recall(0.8), abs=0.03
    )


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(sets_per_block=8)]
)
def test_clusters_and_pairs_match_brute_force_for_any_block_size(spark, similarity):
    texts = dict(enumerate(make_edge_case_texts()))

    join = JaccardJoin(documents(spark, texts.values()), similarity)

    expected = brute_force_clusters(texts)
    assert_same_rows(join.classes_and_links(), expected)
    assert_same_rows(join.classes(), [row[:2] for row in expected])
    set_ids = {row["set_id"] for row in records(join.members())}
    expected_pairs = [
        (*ids, jaccard)
        for ids, jaccard in find_similar_pairs(texts).items()
        if set_ids.issuperset(ids)
    ]
    assert_same_rows(join.pairs(), expected_pairs)


def test_large_cluster_is_found_without_comparing_all_block_pairs(spark, monkeypatch):
    docs = documents(spark, (f"{generate_text(0, 200)} ending{n}" for n in range(400)))
    partner_counts = []
    original_tiles = JaccardJoin._tiles

    def spy_tiles(join, assignments):
        partner_counts.extend(len(row["partners"]) for row in records(assignments))
        return original_tiles(join, assignments)

    monkeypatch.setattr(JaccardJoin, "_tiles", spy_tiles)

    clusters = JaccardJoin(docs, SimilarityConfig(sets_per_block=10)).classes()

    assert_same_rows(clusters, [(n, 0) for n in range(400)])
    assert sum(partner_counts) < 3 * 400


def test_drop_near_duplicates_keeps_lowest_id_per_cluster_and_all_columns(spark):
    text = generate_text(0, 100)
    similar_text = generate_text(0, 98)
    rows = [
        (2, text),
        (2, text),
        (3, similar_text),
        (3, similar_text),
        (None, text),
        (4, None),
    ]
    docs = add_conflicting_columns(
        frame(spark, DOCUMENT_SCHEMA, rows), "class_id", "bands", "set_id"
    )

    deduped_df = drop_near_duplicates(docs)

    assert deduped_df.columns == docs.columns
    assert_same_rows(
        deduped_df.select("doc_id", "class_id"), [(n, "mine") for n in (2, 2, None, 4)]
    )


def test_empty_input_returns_no_rows(spark):
    assert JaccardJoin(documents(spark, [])).classes().count() == 0


def test_job_matches_brute_force(spark, corpus_dir):
    texts = {row["doc_id"]: row["text"] for row in landed(corpus_dir, "documents")}

    assert_same_rows(
        jobs.group_near_copies(spark, corpus_dir), brute_force_clusters(texts)
    )
