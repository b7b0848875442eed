"""Tests for suffix sorting and substring deduplication against brute-force implementations."""

import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from instep.llm import jobs
from instep.llm.anchors import compute_segments
from instep.llm.substring_dedup import remove_repeated_substrings
from instep.llm.suffix_sort import sort_suffixes
from tests.llm.prose import (
    DOCUMENT_SCHEMA,
    index_by_id,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, frame, landed

BYTE_CHUNKS = st.sampled_from(
    [b"a" * 17, b"ab" * 9, b"a", b"b", b"\0", b"\xff", b"0123456789" * 3]
)
REPETITIVE_BYTES = st.lists(BYTE_CHUNKS, max_size=25).map(b"".join)


def brute_force_dedup(
    texts: dict[int, str | None], window: int
) -> dict[int, tuple[list, bytes]]:
    seen, cleaned = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removal_mask[start : start + window] = b"x" * window
            seen.add(data[start : start + window])
        kept_bytes = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        cleaned[doc_id] = [
            match.span() for match in re.finditer(b"x+", removal_mask)
        ], kept_bytes
    return cleaned


@settings(max_examples=150)
@given(REPETITIVE_BYTES, st.integers(17, 60))
def test_suffix_order_matches_sorted_slices(data, depth):
    starts = np.arange(max(0, len(data) - depth + 1))
    keys = [(start % 2, data[start : start + depth]) for start in starts]

    order, is_tied = sort_suffixes(data, starts, starts % 2, depth)

    assert order.tolist() == sorted(starts, key=keys.__getitem__)
    assert is_tied.tolist() == [
        n > 0 and keys[order[n]] == keys[order[n - 1]] for n in starts
    ]


@settings(max_examples=100)
@given(st.lists(REPETITIVE_BYTES, max_size=5), st.sampled_from([17, 40, 100]))
def test_segments_cover_each_window_once_and_equal_windows_share_anchor(texts, window):
    anchors, covered = {}, []

    segments = compute_segments(pa.array(texts, pa.binary()), window)

    for text_index, start, count, anchor, is_periodic in zip(*segments, strict=True):
        windows = [
            texts[text_index][offset : offset + window]
            for offset in range(start, start + count)
        ]
        assert all(
            anchors.setdefault(window_bytes, anchor) == anchor
            for window_bytes in windows
        )
        assert is_periodic or len(set(windows)) == count
        covered += ((text_index, offset) for offset in range(start, start + count))
    assert covered == [
        (n, offset)
        for n, t in enumerate(texts)
        for offset in range(len(t) - window + 1)
    ]


@pytest.mark.parametrize(("window", "suffixes_per_piece"), [(100, 1 << 18), (30, 200)])
def test_edge_case_texts_match_brute_force(spark, window, suffixes_per_piece):
    passage = generate_text(0, 40)
    long_text = generate_text(1, 30_000)
    texts = [
        None,
        "",
        "short",
        "short",
        passage,
        passage,
        "x" * window,
        "x" * (window + 1),
    ]
    texts += [
        "na " * 900,
        f"{passage}é{passage}è",
        long_text + long_text[500:900],
        long_text[90_000:90_300],
    ]
    texts += [passage[:20], passage[20:], generate_text(2, 30) * 2]
    texts += [
        f"{generate_text(n, 5)} {passage[n % 7 :]} {generate_text(-n, 5)}"
        for n in range(10, 160)
    ]

    cleaned = index_by_id(
        remove_repeated_substrings(documents(spark, texts), window, suffixes_per_piece)
    )

    for doc_id, (spans, kept_bytes) in brute_force_dedup(
        dict(enumerate(texts)), window
    ).items():
        row = cleaned[doc_id]
        assert [(span["start"], span["end"]) for span in row["spans"]] == spans
        assert (row["kept"], row["text"]) == (
            kept_bytes,
            kept_bytes.decode(errors="ignore"),
        )


def test_drops_duplicate_rows_and_null_ids(spark):
    text = generate_text(0, 50)
    docs_df = frame(
        spark, DOCUMENT_SCHEMA, [(5, text), (5, text), (None, text), (9, text)]
    )

    cleaned_df = remove_repeated_substrings(
        add_conflicting_columns(docs_df, "spans", "start", "kept")
    )

    assert_same_rows(cleaned_df.select("doc_id", "text"), [(5, text), (9, "")])


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(documents(spark, [])).count() == 0


def test_job_matches_brute_force(spark, corpus_dir):
    texts = {row["doc_id"]: row["text"] for row in landed(corpus_dir, "documents")}
    expected = []
    for doc_id, (spans, kept_bytes) in brute_force_dedup(texts, 100).items():
        n_bytes = len((texts[doc_id] or "").encode())
        digest = hashlib.sha256(kept_bytes).hexdigest()
        expected.append(
            (doc_id, n_bytes, n_bytes - len(kept_bytes), len(spans), digest)
        )

    assert_same_rows(jobs.dedup_substrings(spark, corpus_dir), expected)
