"""Document scoring by cross-entropy difference (Moore and Lewis, 2010).

One n-gram model is trained on the target documents and a background model on all documents. They
share the same vocabulary, order and smoothing, and background counts are scaled to the target's
size. The lower a document's target loss relative to its background loss, the more similar it is
to the target.

The vocabulary and the counts grow with the corpus, so they are neither collected nor broadcast.
Documents are encoded in blocks. Each block sends the 64-bit hash of each distinct word to that
word's shard, which responds with the word id. The block then sends each distinct n-gram once, with
its local counts, to that n-gram's shard, which sums the counts and responds with only the totals.
Responses preserve request order.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from instep.frames import ddl_to_arrow_schema
from instep.llm.arrays import (
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    runs,
    stable_argsort,
)
from instep.llm.corpus import materialize
from instep.llm.packets import (
    PACKET_SCHEMA,
    ShardRouter,
    compress_records,
    read_shard_records,
    unpack,
)
from instep.llm.texts import chunks, split_tokens

# This token ends each document and pads the context at its start.
_BOUNDARY_ID = 1
_UNKNOWN_ID = 2
_FIRST_WORD_ID = 3
# A stored token is 0 for a boundary, otherwise a 1-based index into the block's word dictionary.
_DOCUMENTS_SCHEMA = (
    "doc_ids array<long>, is_target array<boolean>, lengths array<long>, "
    "n_tokens long, n_target_tokens long, tokens binary, n_words long"
)
_HASHED_BLOCKS_SCHEMA = f"{_DOCUMENTS_SCHEMA}, words binary"
_WORD_IDS_SCHEMA = "block long, numbers binary, last_number long, n_new_words long"
_LOSSES_SCHEMA = (
    "doc_id long, n_tokens long, target_loss double, background_loss double"
)


@dataclass(frozen=True)
class NgramModel:
    """Settings shared by the target and background models.

    The vocabulary contains every word that occurs at least `min_count` times in the whole corpus.
    All rarer words are counted and scored as a single unknown word. Each order is smoothed towards
    the next lower order with `prior` pseudo-counts; unigrams use add-one smoothing.
    """

    order: int = 2
    min_count: int = 2
    prior: float = 500.0
    bytes_per_block: int = 3 << 20
    ngrams_per_shard: int = 2 << 20

    def __post_init__(self) -> None:
        if self.order < 1:
            raise ValueError("the order must be positive")


def score_cross_entropy(
    docs: DataFrame, is_target: Column, model: NgramModel = NgramModel()
) -> DataFrame:
    """Score every row against the rows where `is_target` is true; null is treated as false.

    Returns `doc_id`, `n_tokens`, `target_loss` and `background_loss` in bits per token, and
    `score`, the target loss minus the background loss. Scoring is leave-one-out: a document's own
    counts are excluded, so target documents have no advantage. Tokenization uses `split_tokens`.

    End of text counts as a token, so a null or empty text has one token. Null and duplicate ids
    are preserved, and duplicate rows are counted each time. With no target rows, both models are
    uniform and all scores are 0. Empty input returns no rows. Other columns are not read.
    """
    input_df = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        "text",
        F.coalesce(is_target, F.lit(False)).alias("is_target"),
    )
    encoded = input_df.mapInArrow(
        partial(_encode_blocks, model.bytes_per_block), _HASHED_BLOCKS_SCHEMA
    )
    blocks = materialize(encoded.withColumn("block", F.monotonically_increasing_id()))
    sums = (F.zeroifnull(F.sum(name)) for name in ("n_target_tokens", "n_tokens"))
    n_blocks, *totals = blocks.agg(F.count("*"), *sums).first()

    count_router = ShardRouter(
        math.ceil((totals[1] + 1) * model.order / model.ngrams_per_shard)
    )
    # Use more sender shards than blocks to keep hash collisions rare.
    sender_router = ShardRouter(4 * n_blocks + 1)
    blocks = blocks.withColumn(
        "sender", F.pmod(F.xxhash64("block"), F.lit(sender_router.count))
    )
    blocks = materialize(
        _Vocabulary(model.min_count, count_router, sender_router).numbered(blocks)
    )
    n_words, max_word_id = blocks.agg(
        F.sum("n_new_words"), F.max("last_number")
    ).first()
    n_symbols = (n_words or 0) + 2
    base = 1 << (max_word_id or _UNKNOWN_ID).bit_length()

    scorer = _Scorer(
        model,
        n_symbols,
        base,
        *totals,
        count_router,
        sender_router,
        ddl_to_arrow_schema(_LOSSES_SCHEMA),
    )
    requests = count_router.grouped(blocks.mapInArrow(scorer.ask, PACKET_SCHEMA))
    responses = sender_router.grouped(
        requests.applyInArrow(lambda packets: scorer.answer(packets), PACKET_SCHEMA)
    )
    cogrouped = blocks.toDF(*blocks.columns).groupBy("sender").cogroup(responses)
    losses = cogrouped.applyInArrow(
        lambda group, packets: scorer.score(group, packets), _LOSSES_SCHEMA
    )
    return losses.withColumn("score", F.col("target_loss") - F.col("background_loss"))


def _encode_blocks(
    max_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches, max_bytes):
        words = split_tokens(chunk["text"])
        encoded = pc.dictionary_encode(words.values)
        hashes = words._replace(values=encoded.dictionary).hashes().view(np.int64)
        indices = encoded.indices.to_numpy()
        counts = np.bincount(indices)
        # Give frequent words the lowest indices, since small integers compress better.
        by_frequency = np.argsort(-counts, kind="stable")
        lengths = words.counts + 1
        tokens = np.zeros(lengths.sum(), np.int64)
        tokens[concat_ranges(lengths_to_offsets(lengths)[:-1], words.counts)] = (
            stable_argsort(by_frequency)[indices] + 1
        )
        is_target = chunk["is_target"].to_numpy(zero_copy_only=False)
        fields = {
            "doc_ids": pa.ListArray.from_arrays([0, len(chunk)], chunk["doc_id"]),
            "is_target": [is_target],
            "lengths": [lengths],
            "n_tokens": [len(tokens)],
            "n_target_tokens": [lengths[is_target].sum()],
            "tokens": [compress_records(tokens[None])],
            "n_words": [len(hashes)],
            "words": [
                compress_records(np.stack([hashes[by_frequency], counts[by_frequency]]))
            ],
        }
        yield pa.record_batch(fields)


def _unpack_cell(
    rows: pa.Table | pa.RecordBatch, row_idx: int, data_col: str, size_col: str
) -> np.ndarray:
    return unpack(rows[data_col][row_idx].as_py(), rows[size_col][row_idx].as_py())


@dataclass(frozen=True)
class _Vocabulary:
    """A distributed vocabulary. Each word's id is assigned by the shard that sums its counts."""

    min_count: int
    counters: ShardRouter
    senders: ShardRouter

    def numbered(self, blocks: DataFrame) -> DataFrame:
        """Replace each block's word hashes (`words`) with word ids (`numbers`).

        A vocabulary word counts as new only in the first block that contains it, so `n_new_words`
        sums to the vocabulary size.
        """
        nonempty_blocks = blocks.select("block", "sender", "n_words", "words").where(
            "n_words > 0"
        )
        requests = self.counters.grouped(
            nonempty_blocks.mapInArrow(self.ask, PACKET_SCHEMA)
        )
        responses = requests.applyInArrow(
            lambda packets: self.answer(packets), PACKET_SCHEMA
        )
        blocks_by_sender = blocks.toDF(*blocks.columns).groupBy("sender")
        return blocks_by_sender.cogroup(self.senders.grouped(responses)).applyInArrow(
            lambda rows, packets: self.adopt(rows, packets),
            f"{_DOCUMENTS_SCHEMA}, sender long, {_WORD_IDS_SCHEMA}",
        )

    def ask(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx, sender in enumerate(batch["sender"].to_pylist()):
                hashes, counts = _unpack_cell(batch, row_idx, "words", "n_words")
                block_id = batch["block"][row_idx].as_py()
                reply_to = np.full(len(hashes), sender), np.full(len(hashes), block_id)
                yield self.counters.send(
                    self.counters.of(hashes), *reply_to, hashes, counts
                )

    def answer(self, packets: pa.Table) -> pa.Table:
        senders, block_ids, hashes, counts = read_shard_records(packets)
        shard = packets["route"][0].as_py()
        sort_idx = np.argsort(hashes)
        run_starts, run_lengths = runs(hashes[sort_idx])
        totals = np.add.reduceat(counts[sort_idx], run_starts)
        in_vocabulary = totals >= self.min_count
        # Ids are interleaved across shards; each shard assigns its most frequent words first.
        rank = stable_argsort(np.argsort(-totals, kind="stable"))
        assigned_ids = _FIRST_WORD_ID + rank * self.counters.count + shard
        word_ids, first_block_ids = np.empty((2, len(hashes)), np.int64)
        word_ids[sort_idx] = np.repeat(
            np.where(in_vocabulary, assigned_ids, _UNKNOWN_ID), run_lengths
        )
        first_block_ids[sort_idx] = np.repeat(
            np.minimum.reduceat(block_ids[sort_idx], run_starts), run_lengths
        )
        is_new = (block_ids == first_block_ids) & (word_ids != _UNKNOWN_ID)
        return pa.table(
            self.senders.send(
                senders, block_ids, np.full(len(hashes), shard), word_ids, is_new
            )
        )

    def adopt(self, blocks: pa.Table, packets: pa.Table) -> pa.Table:
        # A block of empty texts sends no requests, so there may be no responses.
        responses = (
            read_shard_records(packets) if len(packets) else np.empty((4, 0), np.int64)
        )
        resolved = [
            self._numbers(blocks, row_idx, responses) for row_idx in range(len(blocks))
        ]
        for name, values in zip(
            ("numbers", "last_number", "n_new_words"), zip(*resolved)
        ):
            blocks = blocks.append_column(name, pa.array(values))
        return blocks.drop_columns("words")

    def _numbers(
        self, blocks: pa.Table, row_idx: int, responses: np.ndarray
    ) -> tuple[bytes, int, int]:
        hashes, _ = _unpack_cell(blocks, row_idx, "words", "n_words")
        block_mask = responses[0] == blocks["block"][row_idx].as_py()
        shards, received_ids, is_new = responses[1:].compress(block_mask, axis=1)
        word_ids = np.empty_like(hashes)
        word_ids[stable_argsort(self.counters.of(hashes))] = received_ids[
            stable_argsort(shards)
        ]
        return (
            compress_records(word_ids[None]),
            word_ids.max(initial=_UNKNOWN_ID),
            is_new.sum(),
        )


def _compute_ngram_ids(
    contexts: np.ndarray, tokens: np.ndarray, base: int, order: int
) -> np.ndarray:
    """Combine context and last token into an n-gram id: exact if it fits 63 bits, else hashed."""
    if base**order <= 1 << 63:
        return contexts * base + tokens
    return (mix64(mix64(contexts) + tokens.astype(np.uint64)) >> 1).view(np.int64)


class _TokenBlock:
    """The token ids of a block of documents, flattened into one array."""

    def __init__(self, rows: pa.Table | pa.RecordBatch, row_idx: int) -> None:
        self.number = rows["block"][row_idx].as_py()
        self.doc_ids = rows["doc_ids"][row_idx].values
        self.lengths = rows["lengths"][row_idx].values.to_numpy()
        self.is_target = rows["is_target"][row_idx].values.to_numpy(
            zero_copy_only=False
        )
        word_ids = np.append(
            _BOUNDARY_ID, _unpack_cell(rows, row_idx, "numbers", "n_words")
        )
        self.tokens = word_ids[_unpack_cell(rows, row_idx, "tokens", "n_tokens")[0]]
        self.document = parent_indices(self.lengths)
        self.firsts = lengths_to_offsets(self.lengths)[:-1]

    def ngrams(self, order: int, base: int) -> Iterator[np.ndarray]:
        """Yield the ids of the n-grams ending at each token, for n from 1 to `order`."""
        boundary = np.array([_BOUNDARY_ID])
        ngrams, padding = self.tokens, boundary
        yield ngrams
        for length in range(2, order + 1):
            ngrams = _compute_ngram_ids(
                self.before(ngrams, padding), self.tokens, base, length
            )
            padding = _compute_ngram_ids(padding, boundary, base, length)
            yield ngrams

    def before(self, values: np.ndarray, fill_value: np.ndarray) -> np.ndarray:
        """Lag `values` by one token, using `fill_value` at the start of each document."""
        shifted = np.roll(values, 1, axis=-1)
        shifted[..., self.firsts] = fill_value
        return shifted


@dataclass(frozen=True)
class _Scorer:
    """Evaluates both models at once. Count arrays have a target row and a background row."""

    model: NgramModel
    n_symbols: int
    base: int
    target_tokens: int
    all_tokens: int
    counters: ShardRouter
    senders: ShardRouter
    schema: pa.Schema

    def ask(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx, sender in enumerate(batch["sender"].to_pylist()):
                block = _TokenBlock(batch, row_idx)
                in_target = block.is_target[block.document]
                for request_id, ngrams in self._questions(block):
                    sort_idx = stable_argsort(ngrams)
                    run_starts, counts = runs(ngrams[sort_idx])
                    target_counts = np.add.reduceat(
                        in_target[sort_idx], run_starts, dtype=np.int64
                    )
                    distinct_ngrams = ngrams[sort_idx[run_starts]]
                    reply_to = np.full(len(run_starts), sender), np.full(
                        len(run_starts), request_id
                    )
                    shards = self.counters.of(distinct_ngrams)
                    yield self.counters.send(
                        shards, *reply_to, distinct_ngrams, target_counts, counts
                    )

    def answer(self, packets: pa.Table) -> pa.Table:
        senders, request_ids, ngrams, *model_counts = read_shard_records(packets)
        sort_idx = stable_argsort(ngrams)
        run_starts, run_lengths = runs(ngrams[sort_idx])
        for counts in model_counts:
            counts[sort_idx] = np.repeat(
                np.add.reduceat(counts[sort_idx], run_starts), run_lengths
            )
        shards = np.full(len(ngrams), packets["route"][0].as_py())
        return pa.table(self.senders.send(senders, request_ids, shards, *model_counts))

    def score(self, blocks: pa.Table, packets: pa.Table) -> pa.Table:
        responses = read_shard_records(packets)
        scored = [
            self._losses(_TokenBlock(blocks, row_idx), responses)
            for row_idx in range(len(blocks))
        ]
        return pa.Table.from_batches(scored, self.schema)

    def _questions(self, block: _TokenBlock) -> Iterator[tuple[int, np.ndarray]]:
        """Pair the block's n-grams of each order with a globally unique request id."""
        order = self.model.order
        return enumerate(block.ngrams(order, self.base), block.number * order)

    def _losses(self, block: _TokenBlock, responses: np.ndarray) -> pa.RecordBatch:
        scale = np.array([[1.0], [self.target_tokens / self.all_tokens]])
        in_model = np.stack([block.is_target, np.ones_like(block.is_target)])
        totals = (
            np.array([[self.target_tokens], [self.all_tokens]])
            - in_model * block.lengths
        )

        probs, prior = 1 / self.n_symbols, self.n_symbols
        context_counts = (totals * scale)[:, block.document]
        n_documents = None
        for request_id, ngrams in self._questions(block):
            response = responses[1:].compress(responses[0] == request_id, axis=1)
            counts = self._counts_elsewhere(block, ngrams, response, in_model) * scale
            probs = (counts + prior * probs) / (context_counts + prior)
            if n_documents is None:
                n_documents = counts[:, block.firsts + block.lengths - 1]
            context_counts = block.before(counts, n_documents)
            prior = self.model.prior
        losses = np.add.reduceat(-np.log2(probs), block.firsts, axis=1) / block.lengths
        return pa.record_batch(
            [block.doc_ids, block.lengths, *losses], schema=self.schema
        )

    def _counts_elsewhere(
        self,
        block: _TokenBlock,
        ngrams: np.ndarray,
        response: np.ndarray,
        in_model: np.ndarray,
    ) -> np.ndarray:
        """Return leave-one-out counts: how often each token's n-gram occurs in other documents."""
        sort_idx = stable_argsort(ngrams)
        sorted_ngrams = ngrams[sort_idx]
        doc_idx = block.document[sort_idx]
        run_starts, run_lengths = runs(sorted_ngrams)
        response_idx = np.empty_like(run_starts)
        response_idx[stable_argsort(self.counters.of(sorted_ngrams[run_starts]))] = (
            stable_argsort(response[0])
        )
        _, per_doc_counts = runs(sorted_ngrams, doc_idx)
        lookup_idx, self_counts = np.empty((2, len(sort_idx)), np.int64)
        lookup_idx[sort_idx] = np.repeat(response_idx, run_lengths)
        self_counts[sort_idx] = np.repeat(per_doc_counts, per_doc_counts)
        return (
            response[1:].take(lookup_idx, axis=1)
            - in_model.take(block.document, axis=1) * self_counts
        )
