"""Benchmark contamination detection in training documents, using word-level Wu-Manber search.

By default, every 13-word window of a benchmark item is a pattern. The patterns are shipped to the
executors, so the documents are scanned once and never shuffled. A benchmark too large for that is
searched in multiple passes, which bounds the amount of data sent to each task.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from instep.frames import ddl_to_arrow_schema, checkpoint
from instep.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    runs,
    stable_argsort,
)
from instep.llm.corpus import unique_column_name
from instep.llm.texts import split_words, iter_text_slices
from instep.llm.wu_manber import WuManberMatcher

_MATCHES_SCHEMA = (
    "n_words long, spans array<struct<start: long, end: long>>, item_ids array<string>"
)


@dataclass(frozen=True)
class ContaminationRule:
    """Criteria for flagging a document as contaminated.

    A window is `window` consecutive words of an item, or the whole item if it is shorter. A
    document is contaminated if matching windows cover at least `min_share` of its words, and at
    least one word. Each pass searches for about `bytes_per_pass` of benchmark text.
    """

    window: int = 13
    min_share: Fraction = Fraction(1, 20)
    bytes_per_pass: int = 4 << 20


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Search every row for the items in `benchmark`, which has `item_id` and `text` columns.

    Returns `doc_id`, `n_words`, `spans` (matched word ranges, end exclusive), `item_ids` (as
    sorted strings), `n_hit` and `contaminated`. Tokenization uses `split_words`.

    Rows are evaluated independently, so null and duplicate ids are preserved. A null text has no
    words, in either input. Items with a null id still match but are omitted from `item_ids`, and
    duplicate item ids are listed once. An empty benchmark matches nothing. Other columns are not
    read.
    """
    matches_df = _with_matches(docs.select("doc_id", "text"), "found", benchmark, rule)
    matches = F.col("found")
    contaminated = _is_contaminated(matches, rule).alias("contaminated")
    return matches_df.select(
        "doc_id", "found.*", _count_matched_words(matches).alias("n_hit"), contaminated
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop the rows that `find_contamination` flags, preserving all columns."""
    matches_col = unique_column_name(docs, "found")
    matches_df = _with_matches(docs, matches_col, benchmark, rule)
    return matches_df.where(~_is_contaminated(F.col(matches_col), rule)).drop(
        matches_col
    )


def _count_matched_words(matches: Column) -> Column:
    zero = F.lit(0).cast("long")
    return F.aggregate(
        matches["spans"], zero, lambda acc, span: acc + span["end"] - span["start"]
    )


def _is_contaminated(matches: Column, rule: ContaminationRule) -> Column:
    n_matched = _count_matched_words(matches)
    threshold = rule.min_share
    return (n_matched > 0) & (
        n_matched * threshold.denominator >= matches["n_words"] * threshold.numerator
    )


def _with_matches(
    docs: DataFrame, matches_col: str, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    docs = docs.withColumn(matches_col, F.lit(None).cast(f"struct<{_MATCHES_SCHEMA}>"))
    for shard_idx, items in enumerate(
        _iter_benchmark_shards(benchmark, rule.bytes_per_pass)
    ):
        matches = _build_search_column(_Items(items, rule.window), F.col(matches_col))
        docs = (checkpoint(docs) if shard_idx else docs).withColumn(
            matches_col, matches
        )
    return docs


def _iter_benchmark_shards(benchmark: DataFrame, max_bytes: int) -> Iterator[pa.Table]:
    """Hash-partition the benchmark into shards of about `max_bytes` and collect each in turn."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    total_bytes = items.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    n_shards = math.ceil(total_bytes / max_bytes)
    shard = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards))
    for shard_idx in range(n_shards):
        yield items.where(shard == shard_idx).distinct().toArrow()


def _build_search_column(items: "_Items", previous_matches: Column) -> Column:
    matches_type = pa.struct(ddl_to_arrow_schema(_MATCHES_SCHEMA))

    def search(texts: pa.Array, previous: pa.Array) -> pa.Array:
        chunks = (
            items.search(texts[text_slice], previous[text_slice].to_pylist())
            for text_slice in iter_text_slices(texts)
        )
        return pa.array(
            [matches for chunk in chunks for matches in chunk], matches_type
        )

    return F.arrow_udf(search, f"struct<{_MATCHES_SCHEMA}>")(
        F.col("text"), previous_matches
    )


class _WindowIndex:
    """An inverted index from the distinct windows of one length to the items containing them."""

    def __init__(self, windows: np.ndarray, items: np.ndarray) -> None:
        patterns, pattern_ids, counts = np.unique(
            windows, axis=0, return_inverse=True, return_counts=True
        )
        self.matcher = WuManberMatcher(patterns)
        self._items = items[stable_argsort(pattern_ids)]
        self._firsts = lengths_to_offsets(counts)
        self._counts = counts

    def items_of(self, pattern_ids: np.ndarray) -> np.ndarray:
        pattern_ids = np.unique(pattern_ids)
        return np.unique(
            self._items[
                concat_ranges(self._firsts[pattern_ids], self._counts[pattern_ids])
            ]
        )


class _Items:
    """Benchmark items encoded as patterns of word ids.

    Each window length has its own matcher, so a one-word item does not reduce the Wu-Manber shift
    distance for longer patterns.
    """

    def __init__(self, items: pa.Table, window: int) -> None:
        words = split_words(items["text"].combine_chunks())
        self._ids = items["item_id"].to_pylist()
        self._vocabulary = pc.unique(words.values)
        word_ids = words.ids(self._vocabulary)
        offsets = lengths_to_offsets(words.counts)[:-1]
        lengths = np.minimum(words.counts, window)
        self._windows = []
        for length in np.unique(lengths[lengths > 0]):
            window_counts = np.where(lengths == length, words.counts - length + 1, 0)
            positions = concat_ranges(offsets, window_counts)[:, None] + np.arange(
                length
            )
            self._windows.append(
                _WindowIndex(word_ids[positions], parent_indices(window_counts))
            )

    def search(
        self, texts: pa.Array, previous_matches: list[dict | None]
    ) -> list[dict]:
        """Search each text for these items and merge the matches with those of previous passes."""
        words = split_words(texts)
        word_ids = words.ids(self._vocabulary)
        offsets = lengths_to_offsets(words.counts)
        results = [
            previous or {"n_words": count, "spans": [], "item_ids": []}
            for previous, count in zip(
                previous_matches, words.counts.tolist(), strict=True
            )
        ]
        for index in self._windows:
            length = index.matcher.length
            starts, pattern_ids = index.matcher.find(word_ids)
            text_indices = np.searchsorted(offsets, starts, "right") - 1
            sort_idx = stable_argsort(starts)
            sort_idx = sort_idx[
                (starts + length <= offsets[text_indices + 1])[sort_idx]
            ]
            for run_start, count in zip(*runs(text_indices[sort_idx]), strict=True):
                hits, text_idx = (
                    sort_idx[run_start : run_start + count],
                    text_indices[sort_idx[run_start]],
                )
                result = results[text_idx]
                result["spans"] = _merge_spans(
                    result["spans"], starts[hits] - offsets[text_idx], length
                )
                item_ids = {
                    self._ids[item] for item in index.items_of(pattern_ids[hits])
                } - {None}
                result["item_ids"] = sorted(item_ids.union(result["item_ids"]))
        return results


def _merge_spans(spans: list[dict], starts: np.ndarray, length: int) -> list[dict]:
    new_spans = ((start, start + length) for start in starts.tolist())
    merged = []
    for start, end in sorted(
        [*((span["start"], span["end"]) for span in spans), *new_spans]
    ):
        if merged and start <= merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], end)
        else:
            merged.append({"start": start, "end": end})
    return merged
