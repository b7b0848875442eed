"""UUIDs and hashes that identify rows and documents."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from instep.functions.times import EXACT_TIME_OPTIONS, whole

_UUID = whole(r"\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}")

# Standard parameters of the 64-bit FNV hash.
_FNV_OFFSET_BASIS = 14695981039346656037
_FNV_PRIME = 1099511628211


def canonical_uuid(text: Column) -> Column:
    """Lowercase a UUID in 8-4-4-4-12 format. Return null for any other string."""
    return F.when(text.rlike(_UUID), F.lower(text))


def uuid_to_bytes(text: Column) -> Column:
    """Convert a UUID in 8-4-4-4-12 format to 16 bytes. Return null for any other string."""
    return F.when(text.rlike(_UUID), F.unhex(F.replace(text, F.lit("-"))))


def uuid_from_bytes(data: Column) -> Column:
    """Format 16 bytes as a lowercase 8-4-4-4-12 UUID."""
    pattern = "(.{8})(.{4})(.{4})(.{4})(.{12})"
    return F.regexp_replace(F.lower(F.hex(data)), pattern, "$1-$2-$3-$4-$5")


def content_uuid(*cols: Column) -> Column:
    """Derive a deterministic UUID from column values.

    The values are hashed as JSON, which distinguishes null from an empty string and preserves
    field boundaries. Column names do not affect the result.
    """
    fields = F.struct(*(col.alias(str(index)) for index, col in enumerate(cols)))
    return _uuid_from_digest(
        F.sha2(F.to_json(fields, EXACT_TIME_OPTIONS), 256), version=8
    )


def name_uuid(name: Column) -> Column:
    """Return the version 5 UUID of a binary name in the nil namespace."""
    return _uuid_from_digest(F.sha1(F.concat(F.lit(bytes(16)), name)), version=5)


def _uuid_from_digest(digest: Column, version: int) -> Column:
    variant = F.translate(F.substring(digest, 17, 1), "0123456789abcdef", "89ab" * 4)
    return F.concat(
        F.substring(digest, 1, 8),
        F.lit("-"),
        F.substring(digest, 9, 4),
        F.lit(f"-{version}"),
        F.substring(digest, 14, 3),
        F.lit("-"),
        variant,
        F.substring(digest, 18, 3),
        F.lit("-"),
        F.substring(digest, 21, 12),
    )


def fnv1a_64(text: Column) -> Column:
    """Return the unsigned 64-bit FNV-1a hash of a string's UTF-8 bytes as a decimal string."""
    return F.arrow_udf(_fnv1a_batch, "string")(text)


def _fnv1a_batch(texts: pa.Array) -> pa.Array:
    """Hash a batch of strings, vectorized across rows one byte position at a time."""
    texts = texts.cast(pa.large_string())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(data_buffer, np.uint8)
    lengths = np.diff(offsets)
    sort_order = np.argsort(-lengths)
    starts = offsets[:-1][sort_order]
    active_counts = len(texts) - np.cumsum(np.bincount(lengths))

    hashes = np.full(len(texts), _FNV_OFFSET_BASIS, np.uint64)
    for position, count in enumerate(active_counts):
        hashes[:count] = (hashes[:count] ^ data[starts[:count] + position]) * np.uint64(
            _FNV_PRIME
        )
    null_mask = texts.is_null().to_numpy(zero_copy_only=False)
    return pa.array(hashes[np.argsort(sort_order)], mask=null_mask).cast(pa.string())
