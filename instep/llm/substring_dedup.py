"""Exact substring deduplication across a corpus, using a partitioned suffix array.

1. Split texts into segments by anchor. A segment whose anchor is unique cannot contain a
   duplicate; in most corpora this covers most segments, and their bytes are never shuffled.
2. Range-partition and sort the remaining segments by anchor, document and start offset, so a
   skewed anchor is spread over as many tasks as it needs.
3. In each task, build suffix arrays over pieces of bounded size with deep-shallow sorting. A
   suffix that matches its predecessor over a full window is a duplicate.
4. When an anchor spans several pieces, each piece retains its own first occurrence of a window.
   Deduplicate these across pieces in a final pass.

Hashes only select which suffixes are compared; equality is decided on the bytes. The exception is
whole-document duplicates, which are detected by SHA-256 and excluded before these steps.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from instep.frames import ddl_to_arrow_schema, join_lookup, union_all
from instep.llm.anchors import MAX_WINDOW, compute_segments
from instep.llm.arrays import parent_indices, concat_ranges, runs, iter_batch_slices
from instep.llm.corpus import prepare_ids_for_join, materialize, deduplicate_by_id
from instep.llm.packets import PACKET_SCHEMA, ShardRouter, read_shard_records
from instep.llm.suffix_sort import SHALLOW_DEPTH, sort_suffixes
from instep.llm.texts import chunks, concat_texts

_BYTES_PER_BLOCK = 8 << 20
_BYTES_PER_SHARD = 16 << 20
_FINGERPRINTS_PER_SHARD = 1 << 19

_CANDIDATE_SCHEMA = "doc_id long, start long, count long, anchor long"
_SEGMENT_SCHEMA = f"{_CANDIDATE_SCHEMA}, text binary"
_RUN_SCHEMA = "doc_id long, start long, count long, text binary"
_CLEANED_SCHEMA = (
    "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, "
    "kept binary, text string"
)


def remove_repeated_substrings(
    docs: DataFrame, window: int = 100, suffixes_per_piece: int = 1 << 18
) -> DataFrame:
    """Remove every UTF-8 byte covered by a `window`-byte substring that also occurs earlier.

    Earlier means in a document with a smaller id, or at a lower offset in the same document.
    Substrings may overlap, never cross documents, and are matched against the original input.
    Returns `doc_id`, `n_bytes`, `spans` (the maximal removed byte ranges, end exclusive), `kept`
    (the remaining bytes) and `text` (those bytes decoded, dropping incomplete characters).

    Null text is treated as empty. Rows with a null id are dropped, and rows that share an id are
    deduplicated to the maximum text. Empty input returns no rows. Other columns are not read.
    """
    if not SHALLOW_DEPTH < window <= MAX_WINDOW:
        raise ValueError(
            f"the window must have {SHALLOW_DEPTH + 1} to {MAX_WINDOW} bytes"
        )
    texts = deduplicate_by_id(docs).withColumn("text", F.col("text").cast("binary"))
    duplicates = _find_duplicate_windows(
        texts.where(F.length("text") >= window), window, suffixes_per_piece
    )
    span = F.struct(
        "start", (F.col("start") + F.col("count") + window - 1).alias("end")
    )
    spans = duplicates.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(span)).alias("spans")
    )
    with_spans = texts.join(materialize(spans).hint("merge"), "doc_id", "left")
    with_spans = with_spans.selectExpr(
        "doc_id", "text", "spans.start AS starts", "spans.end AS ends"
    )
    return with_spans.mapInArrow(
        partial(_remove_spans, ddl_to_arrow_schema(_CLEANED_SCHEMA)), _CLEANED_SCHEMA
    )


def _find_duplicate_windows(
    texts: DataFrame, window: int, suffixes_per_piece: int
) -> DataFrame:
    """Return runs of `count` consecutive windows from `start`, all of which also occur earlier."""
    digest = F.unhex(F.sha2("text", 256))
    size = F.length("text").cast("long")
    digests = materialize(
        texts.select("doc_id", digest.alias("digest"), size.alias("size"))
    )
    total_bytes = digests.agg(F.sum("size")).first()[0] or 1
    exact_duplicates = materialize(_find_exact_duplicates(digests, window))
    unique_texts = texts.join(
        prepare_ids_for_join(exact_duplicates, "doc_id"), "doc_id", "left_anti"
    )

    shards = ShardRouter(math.ceil(total_bytes / _BYTES_PER_SHARD))
    packets = unique_texts.mapInArrow(
        partial(_route_segments, shards, window), PACKET_SCHEMA
    )
    candidates = shards.grouped(packets).applyInArrow(
        _filter_repeated_anchors, _CANDIDATE_SCHEMA
    )
    candidates_by_doc = candidates.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "count", "anchor")).alias("segments")
    )
    segments = texts.join(materialize(candidates_by_doc).hint("merge"), "doc_id")
    segments = materialize(
        segments.mapInArrow(partial(_extract_segments, window), _SEGMENT_SCHEMA)
    )

    sort_cols = "anchor", "doc_id", "start"
    sorted_segments = segments.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    window_runs = materialize(
        sorted_segments.mapInArrow(
            partial(_find_duplicates_within_pieces, window, suffixes_per_piece),
            _RUN_SCHEMA,
        )
    )
    local_duplicates = window_runs.where("text IS NULL").drop("text")
    return union_all(
        [
            exact_duplicates,
            local_duplicates,
            _find_cross_piece_duplicates(window_runs.where("text IS NOT NULL"), window),
        ]
    )


def _find_exact_duplicates(digests: DataFrame, window: int) -> DataFrame:
    groups = digests.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("n")
    )
    duplicates = join_lookup(digests, groups.where("n > 1"), ["digest"], "inner")
    return duplicates.where("doc_id > first").selectExpr(
        "doc_id", "0L AS start", f"size - {window - 1} AS count"
    )


def _find_cross_piece_duplicates(
    first_occurrences: DataFrame, window: int
) -> DataFrame:
    """Find duplicates among each piece's first occurrences, which are distinct within a piece.

    Most of these windows extend past a shared passage into unique text, so only fingerprints are
    shuffled at first. The bytes are compared only where fingerprints match.
    """
    n_windows = first_occurrences.agg(F.sum("count")).first()[0] or 1
    shards = ShardRouter(math.ceil(n_windows / _FINGERPRINTS_PER_SHARD))
    window_expr = f"substring(text, int(step) + 1, {window})"
    fingerprints_expr = (
        f"transform(sequence(0, count - 1), step -> xxhash64({window_expr})) AS prints"
    )
    fingerprints = first_occurrences.selectExpr("doc_id", "start", fingerprints_expr)
    packets = fingerprints.mapInArrow(
        partial(_route_fingerprints, shards), PACKET_SCHEMA
    )
    candidates = shards.grouped(packets).applyInArrow(
        _filter_repeated_anchors, _CANDIDATE_SCHEMA
    )
    candidates = candidates.toDF("doc_id", "start", "step", "print").join(
        first_occurrences, ["doc_id", "start"]
    )
    windows = candidates.selectExpr(
        "doc_id", "start + step AS start", f"{window_expr} AS text"
    )
    rank = F.row_number().over(Window.partitionBy("text").orderBy("doc_id", "start"))
    duplicates = windows.withColumn("rank", rank).where("rank > 1")
    return duplicates.selectExpr("doc_id", "start", "1L AS count")


def _route_fingerprints(
    shards: ShardRouter, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for batch_slice in iter_batch_slices(
            batch["prints"].value_lengths().to_numpy(), _FINGERPRINTS_PER_SHARD
        ):
            doc_id, start, fingerprints = batch[batch_slice].columns
            counts, fingerprints = (
                fingerprints.value_lengths().to_numpy(),
                fingerprints.flatten().to_numpy(),
            )
            run_keys = (
                np.repeat(field.to_numpy(), counts) for field in (doc_id, start)
            )
            is_repeated = np.zeros(len(fingerprints), bool)
            yield shards.send(
                shards.of(fingerprints),
                *run_keys,
                concat_ranges(0, counts),
                fingerprints,
                is_repeated,
            )


def _route_segments(
    shards: ShardRouter, window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Route one segment per anchor and block to that anchor's shard.

    The rest are already flagged as repeated, so they are salted to avoid skew on frequent anchors.
    """
    for block in chunks(batches, _BYTES_PER_BLOCK):
        text_idx, start, count, anchor, is_repeated = compute_segments(
            block["text"], window
        )
        order = np.argsort(anchor)
        run_starts, run_lengths = runs(anchor[order])
        is_repeated[order] |= np.repeat(run_lengths > 1, run_lengths)
        salt = np.arange(len(anchor))
        salt[order[run_starts]] = 0
        doc_id = block["doc_id"].to_numpy()[text_idx]
        yield shards.send(
            shards.of(anchor + salt), doc_id, start, count, anchor, is_repeated
        )


def _filter_repeated_anchors(packets: pa.Table) -> pa.Table:
    doc_id, start, count, anchor, is_repeated = read_shard_records(packets)
    order = np.argsort(anchor)
    _, run_lengths = runs(anchor[order])
    is_repeated[order] |= np.repeat(run_lengths > 1, run_lengths)
    fields = {"doc_id": doc_id, "start": start, "count": count, "anchor": anchor}
    return pa.table(fields).filter(is_repeated > 0)


def _extract_segments(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        data, offsets = concat_texts(chunk["text"])
        text_idx = parent_indices(chunk["segments"].value_lengths().to_numpy())
        start, count, anchor = (
            field.to_numpy() for field in chunk["segments"].flatten().flatten()
        )
        doc_id = chunk["doc_id"].to_numpy()[text_idx]
        fields = {"doc_id": doc_id, "start": start, "count": count, "anchor": anchor}
        substrings = _slice_bytes(data, offsets[text_idx] + start, count + window - 1)
        yield pa.record_batch({**fields, "text": substrings})


def _slice_bytes(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    bounds = zip(starts.tolist(), (starts + lengths).tolist(), strict=True)
    return pa.array([data[start:stop] for start, stop in bounds], pa.binary())


def _find_duplicates_within_pieces(
    window: int, budget: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each piece's duplicates with null text, and its unresolved windows with their bytes."""
    for piece, first_anchor_shared, last_anchor_shared in _split_into_pieces(
        batches, budget
    ):
        data, offsets = concat_texts(piece["text"])
        doc_id, start, count, anchor = (field.to_numpy() for field in piece.columns[:4])
        anchor_group = parent_indices(runs(anchor)[1])
        suffixes = concat_ranges(offsets[:-1], count)
        segment_idx = parent_indices(count)
        order, is_tied = sort_suffixes(
            data, suffixes, anchor_group[segment_idx], window
        )
        is_duplicate = np.empty_like(is_tied)
        is_duplicate[order] = is_tied

        run_starts, run_lengths = runs(segment_idx, is_duplicate)
        row_idx = segment_idx[run_starts]
        run_offsets = suffixes[run_starts]
        is_duplicate_run = is_duplicate[run_starts]
        window_runs = pa.record_batch(
            {
                "doc_id": doc_id[row_idx],
                "start": start[row_idx] + run_offsets - offsets[row_idx],
                "count": run_lengths,
            }
        )
        yield window_runs.filter(is_duplicate_run).append_column(
            "text", pa.nulls(is_duplicate_run.sum(), pa.binary())
        )
        is_shared = (anchor_group == 0) & first_anchor_shared | (
            anchor_group == anchor_group[-1]
        ) & last_anchor_shared
        is_unresolved = is_shared[row_idx] & ~is_duplicate_run
        substrings = _slice_bytes(
            data, run_offsets[is_unresolved], run_lengths[is_unresolved] + window - 1
        )
        yield window_runs.filter(is_unresolved).append_column("text", substrings)


def _split_into_pieces(
    batches: Iterable[pa.RecordBatch], budget: int
) -> Iterator[tuple[pa.RecordBatch, bool, bool]]:
    """Rebatch sorted segments into pieces of at most `budget` windows, preferring anchor boundaries.

    Yields each piece with two flags: whether its first and last anchors may span other pieces.
    """
    pending, first_anchor_shared = None, True
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        while (
            stop := next(iter_batch_slices(pending["count"].to_numpy(), budget)).stop
        ) < len(pending):
            anchor = pending["anchor"].to_numpy()
            boundary = int(np.searchsorted(anchor, anchor[stop]))
            yield pending[: boundary or stop], first_anchor_shared, not boundary
            pending = pending[boundary or stop :]
            first_anchor_shared = not boundary
    if pending is not None:
        yield pending, first_anchor_shared, True


def _remove_spans(
    schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        rows = []
        for doc_id, text, starts, ends in zip(*chunk.columns, strict=True):
            data = text.as_py()
            spans = (
                _merge_overlapping_spans(starts.values, ends.values)
                if starts.is_valid
                else []
            )
            bounds = [0, *(bound for span in spans for bound in span), len(data)]
            kept_bytes = b"".join(
                data[start:end]
                for start, end in zip(bounds[::2], bounds[1::2], strict=True)
            )
            rows.append(
                (
                    doc_id.as_py(),
                    len(data),
                    spans,
                    kept_bytes,
                    kept_bytes.decode(errors="ignore"),
                )
            )
        yield pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))


def _merge_overlapping_spans(starts: pa.Array, ends: pa.Array) -> list[tuple[int, int]]:
    """Merge sorted byte ranges that are adjacent or overlap."""
    start = starts.to_numpy()
    end = np.maximum.accumulate(ends.to_numpy())
    gaps = np.flatnonzero(start[1:] > end[:-1])
    return list(
        zip(
            start[np.r_[0, gaps + 1]].tolist(),
            end[np.r_[gaps, -1]].tolist(),
            strict=True,
        )
    )
