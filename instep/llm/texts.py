"""Vectorized byte access, tokenization and hashing of texts, with no Python object per token."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from instep.llm.arrays import (
    GOLDEN_GAMMA,
    sliding_int64_view,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    iter_batch_slices,
)

CHUNK_BYTES = 1 << 20

_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_LOWERCASE_TABLE = bytes(range(256)).lower()
_WHITESPACE_BYTES = bytes(range(33))
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class TokenizedTexts(NamedTuple):
    """The tokens of a batch of texts as one flat array, with the token count of each text."""

    values: pa.Array
    counts: np.ndarray

    def ids(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each token's vocabulary index, or `len(vocabulary)` for unknown tokens."""
        known_tokens = vocabulary.cast(self.values.type)
        return (
            pc.index_in(self.values, known_tokens)
            .fill_null(len(known_tokens))
            .to_numpy()
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token, computed over all of its bytes."""
        data, offsets = concat_texts(self.values)
        block_counts = (np.diff(offsets) + 7) // 8
        block_idx = concat_ranges(0, block_counts)
        starts = np.repeat(offsets[:-1], block_counts) + 8 * block_idx
        block_lengths = np.minimum(np.repeat(offsets[1:], block_counts) - starts, 8)
        blocks = sliding_int64_view(data)[starts] & _LOW_BYTE_MASKS[block_lengths]
        return np.add.reduceat(
            mix64(blocks + block_idx.view(np.uint64) * GOLDEN_GAMMA),
            lengths_to_offsets(block_counts)[:-1],
        )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split on non-alphanumeric ASCII characters, and lowercase A-Z.

    A null text produces no tokens.
    """
    return _tokenize(texts, _SEPARATORS, _LOWERCASE_TABLE)


def split_tokens(texts: pa.Array) -> TokenizedTexts:
    """Like `split_words`, but preserve case and emit each run of ASCII punctuation as a token."""
    return _tokenize(texts, _WHITESPACE_BYTES, None)


def _tokenize(
    texts: pa.Array, delimiters: bytes, case_table: bytes | None
) -> TokenizedTexts:
    data, offsets = concat_texts(texts)
    class_table = bytes(
        0 if code in delimiters else 1 + (code in _SEPARATORS) for code in range(256)
    )
    byte_classes = np.frombuffer(b"\0" + data.translate(class_table) + b"\0", np.uint8)
    is_boundary = byte_classes[1:] != byte_classes[:-1]
    is_boundary[offsets] = True
    starts, ends = (
        np.flatnonzero(is_boundary & (side > 0))
        for side in (byte_classes[1:], byte_classes[:-1])
    )
    buffers = lengths_to_offsets(ends - starts), data.translate(case_table, delimiters)
    values = pa.Array.from_buffers(
        pa.large_binary(), len(starts), [None, *map(pa.py_buffer, buffers)]
    )
    return TokenizedTexts(values, np.diff(np.searchsorted(starts, offsets)))


def concat_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets, treating null as empty."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = filled.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        filled.offset : filled.offset + len(filled) + 1
    ]
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def decoded(text: pa.Scalar) -> str:
    """Decode a text to a Python string, replacing invalid UTF-8 and treating null as empty."""
    return str(text.as_buffer(), "utf-8", "replace") if text.is_valid else ""


def get_byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy()


def iter_text_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Slice a batch at text boundaries, limiting memory use by byte size rather than row count."""
    return iter_batch_slices(get_byte_lengths(texts), max_bytes)


def chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks by the byte size of their `text` column."""
    for batch in batches:
        for batch_slice in iter_text_slices(batch["text"], max_bytes):
            yield batch[batch_slice]
