"""Tests for cross-entropy difference scoring against a brute-force leave-one-out reference."""

import math
import re
from collections import Counter
from statistics import mean

import pytest
from pyspark.sql import functions as F

from instep.llm import jobs
from instep.llm.cross_entropy import NgramModel, score_cross_entropy
from tests.llm.prose import (
    index_by_id,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import frame, landed, records

FLAGGED_DOCUMENT_SCHEMA = "doc_id long, text string, wanted boolean"


def brute_force_scores(rows: list[tuple], model: NgramModel) -> list[tuple]:
    tokenized_docs = [re.findall(r"\w+|[!?.,]+", text or "") for _, text, _ in rows]
    word_counts = Counter(word for doc in tokenized_docs for word in doc)
    vocabulary = {word for word in word_counts if word_counts[word] >= model.min_count}
    ngrams_by_doc = []
    for doc in tokenized_docs:
        tokens = [
            *["^"] * model.order,
            *(w if w in vocabulary else "*" for w in doc),
            "^",
        ]
        ends = range(model.order + 1, len(tokens) + 1)
        ngrams_by_doc.append([tuple(tokens[end - model.order : end]) for end in ends])

    def compute_loss(eval_ngrams: list, train_docs: list, scale: float) -> float:
        ngram_counts = Counter(
            ngram[-n:]
            for doc in train_docs
            for ngram in doc
            for n in range(1, model.order + 1)
        )
        context_counts = Counter(ngram[:-1] for ngram in ngram_counts.elements())
        token_losses = []
        for ngram in eval_ngrams:
            prob = 1 / (len(vocabulary) + 2)
            prior = len(vocabulary) + 2
            for n in range(1, model.order + 1):
                denominator = scale * context_counts[ngram[-n:-1]] + prior
                prob = (scale * ngram_counts[ngram[-n:]] + prior * prob) / denominator
                prior = model.prior
            token_losses.append(-math.log2(prob))
        return mean(token_losses)

    scale = sum(
        len(ngrams) for row, ngrams in zip(rows, ngrams_by_doc) if row[2]
    ) / sum(map(len, ngrams_by_doc))
    scores = []
    for i, doc in enumerate(ngrams_by_doc):
        target_docs = [
            ngrams for n, ngrams in enumerate(ngrams_by_doc) if n != i and rows[n][2]
        ]
        losses = compute_loss(doc, target_docs, 1), compute_loss(
            doc, ngrams_by_doc[:i] + ngrams_by_doc[i + 1 :], scale
        )
        scores.append((rows[i][0], len(doc), *losses, losses[0] - losses[1]))
    return scores


@pytest.mark.parametrize(
    "model",
    [
        NgramModel(),
        NgramModel(order=1, min_count=1),
        NgramModel(order=3, prior=2, bytes_per_block=500, ngrams_per_shard=300),
        NgramModel(
            order=3, min_count=6, prior=2, bytes_per_block=1, ngrams_per_shard=300
        ),
        NgramModel(order=14, prior=2, bytes_per_block=500, ngrams_per_shard=3000),
    ],
)
def test_edge_cases_match_brute_force(spark, model):
    rows = [
        (n, generate_text(n, 40, ["a", "A", "é", "!"]), n % 3 == 0) for n in range(24)
    ]
    rows += [rows[0], (None, "a a b", None), (30, None, True), (31, "", False)]
    docs = add_conflicting_columns(
        frame(spark, FLAGGED_DOCUMENT_SCHEMA, rows), "score", "is_target", "block"
    )

    scored = [
        tuple(row.values())
        for row in records(score_cross_entropy(docs, docs.wanted, model))
    ]

    expected = brute_force_scores(rows, model)
    for actual_row, expected_row in zip(
        sorted(scored, key=str), sorted(expected, key=str), strict=True
    ):
        assert actual_row == pytest.approx(expected_row)


def test_large_vocabulary_has_no_count_collisions(spark):
    n_words = 260_000
    vocabulary_text = " ".join(f"w{n:06d}" for n in range(n_words))
    texts = [
        vocabulary_text,
        vocabulary_text,
        "w000001 w000002",
        "w259997 w259998",
        "never used",
    ]

    scored = index_by_id(
        score_cross_entropy(documents(spark, texts), F.col("doc_id") < 2)
    )

    unigram_prob = 3 / (2 * (n_words + 1) + n_words + 2)
    prior = NgramModel().prior
    loss = mean(
        -math.log2((bigram_count + prior * unigram_prob) / (2 + prior))
        for bigram_count in (0, 2, 0)
    )
    assert [scored[n]["target_loss"] for n in (2, 3)] == pytest.approx(
        [loss, loss], rel=1e-12
    )
    assert scored[3]["target_loss"] < scored[4]["target_loss"]


def test_background_only_word_is_counted_separately(spark):
    # The junk text is synthetic.
    texts = ["a b a b"] * 4 + ["$$$ $$$ $$$"] * 8 + ["a $$$", "a rare"]

    scored = index_by_id(
        score_cross_entropy(documents(spark, texts), F.col("doc_id") < 4)
    )

    junk_row, rare_row = scored[12], scored[13]
    assert junk_row["target_loss"] == pytest.approx(rare_row["target_loss"])
    assert junk_row["score"] > rare_row["score"] + 0.5


def test_unlabelled_in_domain_texts_score_lowest(spark):
    domains = ["ka", "lo", "mi"], ["ka", "su", "te"]
    texts = [
        generate_text(n, 300_000 if n == 150 else 80, domains[n % 2])
        for n in range(200)
    ]
    is_target = (F.col("doc_id") < 100) & (F.col("doc_id") % 2 == 0)

    scored = index_by_id(score_cross_entropy(documents(spark, texts), is_target))

    in_domain, out_of_domain = (
        [scored[n]["score"] for n in range(100 + parity, 200, 2)] for parity in (0, 1)
    )
    assert max(in_domain) < min(out_of_domain)
    assert scored[150]["n_tokens"] == 300_001


def test_handles_empty_target_and_empty_input(spark):
    scored = records(score_cross_entropy(documents(spark, ["a b", "b"]), F.lit(False)))

    assert [row["score"] for row in scored] == [0, 0]
    assert score_cross_entropy(documents(spark, []), F.lit(True)).count() == 0


def test_handles_blank_and_null_texts(spark):
    scored = records(
        score_cross_entropy(documents(spark, ["", None, " "]), F.lit(True))
    )

    expected = brute_force_scores([(n, "", True) for n in range(3)], NgramModel())
    assert sorted(tuple(row.values()) for row in scored) == [
        pytest.approx(row) for row in expected
    ]


def test_job_ranks_good_documents_before_junk(spark, corpus_dir):
    scored = index_by_id(jobs.score_documents(spark, corpus_dir))

    quality = {row["doc_id"]: row["quality"] for row in landed(corpus_dir, "labels")}
    junk_scores, good_scores = (
        [scored[n]["score"] for n in quality if quality[n] == level] for level in (0, 1)
    )
    assert len(scored) == len(landed(corpus_dir, "documents"))
    assert mean(good < junk for good in good_scores for junk in junk_scores) > 0.7
