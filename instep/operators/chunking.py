"""Concatenate text columns and split them into overlapping chunks. Lengths are in code points."""

from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from instep.datatypes import quote
from instep.functions.batched import map_values
from instep.functions.text_forms import format_as_text
from instep.model import TableSpec

# Separators in order of preference: paragraph, line, then word boundaries.
SEPARATORS = ("\n\n", "\n", " ")


class Chunker(Protocol):
    """A strategy for splitting text into chunks."""

    def split(self, text: Column) -> Column:
        """Return the chunks of `text` as an ordered array."""


@dataclass(frozen=True)
class FixedSizeChunker:
    """Start a chunk every `size - overlap` characters, keeping short trailing chunks."""

    size: int = 1000
    overlap: int = 100

    def __post_init__(self) -> None:
        _validate_chunk_sizes(self.size, self.overlap)

    def split(self, text: Column) -> Column:
        # The regex scans the text once; `substring` would rescan from the start for every chunk.
        step = self.size - self.overlap
        return F.regexp_extract_all(
            text, F.lit(f"(?s)(?=(.{{1,{self.size}}}+)).{{1,{step}}}+")
        )


@dataclass(frozen=True)
class RecursiveChunker:
    """Split recursively on the coarsest separator until pieces fit, then merge up to `size`."""

    size: int = 1000
    overlap: int = 500

    def __post_init__(self) -> None:
        _validate_chunk_sizes(self.size, self.overlap)

    def split(self, text: Column) -> Column:
        return map_values(self.split_text, "array<string>", text)

    def split_text(self, text: str | None) -> list[str]:
        trimmed = (chunk.strip(" \t\r\n") for chunk in self._cut(text or ""))
        return [chunk for chunk in trimmed if chunk]

    def _cut(self, text: str) -> Iterator[str]:
        separator = next((s for s in SEPARATORS if s in text), "")
        pieces = filter(None, text.split(separator)) if separator else text
        for too_long, group in groupby(
            pieces, lambda piece: len(piece) >= max(self.size, 2)
        ):
            if too_long:
                for piece in group:
                    yield from self._cut(piece)
            else:
                yield from self._merge(group, separator)

    def _merge(self, pieces: Iterable[str], separator: str) -> Iterator[str]:
        window: deque[str] = deque()
        separator_len = len(separator)
        window_len = -separator_len
        for piece in pieces:
            added_len = separator_len + len(piece)
            if window_len + added_len > self.size:
                yield separator.join(window)
                while window and (
                    window_len > self.overlap or window_len + added_len > self.size
                ):
                    window_len -= separator_len + len(window.popleft())
            window.append(piece)
            window_len += added_len
        yield separator.join(window)


def concat_text_columns(
    spec: TableSpec, columns: Sequence[str], skip_nulls: bool = True
) -> Column:
    """Concatenate columns with newlines. Unless `skip_nulls`, any null makes the result null."""
    if not columns:
        raise ValueError("a text needs at least one column")
    first, *rest = (format_as_text(spec[name]) for name in columns)
    if skip_nulls:
        return F.concat_ws("\n", first, *rest)
    return F.concat(first, *(F.concat(F.lit("\n"), part) for part in rest))


def chunk_rows(
    df: DataFrame, text: Column, chunker: Chunker, keep_columns: Sequence[str]
) -> DataFrame:
    """Return one row per chunk with `keep_columns`, a zero-based `chunk_id` and `chunk_text`."""
    chunks = F.posexplode(chunker.split(text)).alias("chunk_id", "chunk_text")
    return df.select(*map(quote, keep_columns), chunks)


def _validate_chunk_sizes(size: int, overlap: int) -> None:
    if not 0 <= overlap < size:
        raise ValueError(
            f"the overlap must be from 0 to below the chunk size, not {overlap}"
        )
