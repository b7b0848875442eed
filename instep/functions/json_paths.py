"""Edit JSON documents by path while preserving the surrounding text.

Spark does not expose the offsets of nested values, so the edits run in Python. Documents are
prefiltered in the JVM, and only valid ones that an edit could affect are sent to Python.
"""

import json
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import suppress
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from instep.functions import json_values
from instep.functions.batched import map_values

# A path segment is an object key, an array index, or WILDCARD for all elements of an array.
WILDCARD = None
Path = tuple[str | int | None, ...]

# Offsets as (key start, value start, value end). Array elements have no key.
Span = tuple[int, int, int]

# A text replacement as (start, end, replacement).
Splice = tuple[int, int, str]

_SEGMENT = re.compile(r"(?:^|\.)((?:[^.\\]|\\.)*)", re.DOTALL)
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'

_FLAT_CONTAINER = rf'[\[{{](?:[^"\[\]{{}}]++|{_STRING})*+[]}}]'
_SHALLOW_CONTAINER = rf'[\[{{](?:[^"\[\]{{}}]++|{_STRING}|{_FLAT_CONTAINER})*+[]}}]'
_SHALLOW_VALUE = rf"{_STRING}|[\w.+-]++|{_SHALLOW_CONTAINER}"

# Matches a container's next child: its key, if any, and its value, unless too deeply nested.
_CHILD = re.compile(rf"[\s,]*+(?![]}}])((?:({_STRING})\s*+:\s*+)?)({_SHALLOW_VALUE}|)")

_NEXT_BRACKET = re.compile(rf'(?:{_STRING}|[^"\[\]{{}}]++)*+(.)')

# Matches the end of a key that contains a character other than a letter, digit or underscore.
_UNSAFE_KEY_PATTERN = r'(?:[^\w"]|\\")\w*+"\s*+:'


class PathEdit(NamedTuple):
    """A rewrite of the raw JSON text at a path.

    If `shared` is true, all matches of the path in a document get the same replacement, computed
    from a single nested array of their original values.
    """

    path: Path
    rewrite: Callable[[str], str]
    shared: bool = False


def parse_path(text: str) -> Path:
    r"""Parse `a.0.#.b\.c` into segments. A backslash escapes a dot, a digit or `#` in a key."""

    def parse_segment(segment: str) -> str | int | None:
        if segment == "#":
            return WILDCARD
        return (
            int(segment)
            if re.fullmatch("[0-9]+", segment)
            else re.sub(r"\\(.)", r"\1", segment)
        )

    return tuple(map(parse_segment, _SEGMENT.findall(text)))


def edit_paths(text: Column, edits: Sequence[PathEdit]) -> Column:
    """Apply edits to a document. Missing paths are ignored and invalid JSON is left unchanged."""
    return edit_paths_by_group(F.lit(""), text, {"": edits})


def edit_paths_by_group(
    group: Column, text: Column, edits: Mapping[str, Sequence[PathEdit]]
) -> Column:
    """Apply each group's edits to the documents in that group."""
    paths = [edit.path for group_edits in edits.values() for edit in group_edits]
    is_candidate = (
        group.isin(*edits) & _may_contain_paths(text, paths) & json_values.is_json(text)
    )
    child_pattern = _compile_skip_pattern(paths)
    edited = map_values(
        lambda name, document: document
        and _apply_edits(document, edits[name], child_pattern),
        "string",
        group,
        F.when(is_candidate, text),
    )
    return F.coalesce(edited, text)


def remove_paths(text: Column, paths: Sequence[Path]) -> Column:
    """Remove keys and elements and compact the result. Paths refer to the original document."""
    compacted = F.when(json_values.is_json(text), json_values.compact(text))
    pruned = map_values(
        lambda document: document and _remove_document_paths(document, paths),
        "string",
        F.when(_may_contain_paths(text, paths), compacted),
    )
    return F.coalesce(pruned, compacted, text)


def sanitize_keys(text: Column) -> Column:
    """Replace every character other than an ASCII letter or digit with `_` in keys at any depth.

    If sanitized keys collide, the last member is kept. Invalid JSON is left unchanged.
    """
    is_candidate = text.rlike(_UNSAFE_KEY_PATTERN) & json_values.is_json(text)
    sanitized = map_values(
        lambda document: document and _sanitize_document_keys(document),
        "string",
        F.when(is_candidate, json_values.compact(text)),
    )
    return F.coalesce(sanitized, text)


def _may_contain_paths(text: Column, paths: Iterable[Path]) -> Column:
    """Match documents that contain all keys of any path, or an escape that could encode a key."""
    condition = text.contains("\\")
    for path in paths:
        keys = [f'"{segment}"' for segment in path if isinstance(segment, str)]
        condition |= reduce(and_, map(text.contains, keys or ["["]))
    return condition


def _compile_skip_pattern(paths: Iterable[Path]) -> re.Pattern:
    """Compile a variant of `_CHILD` that skips members whose key cannot be part of any path."""
    keys = {segment for path in paths for segment in path if isinstance(segment, str)}
    lookaheads = "".join(f'(?!"{re.escape(key)}")' for key in sorted(keys))
    skipped_member = rf'[\s,]*+{lookaheads}"[^"\\]*+"\s*+:\s*+(?:{_SHALLOW_VALUE})'
    return re.compile(f"(?:{skipped_member})*+{_CHILD.pattern}")


class _JsonScanner:
    """Locates values in valid JSON text, scanning each container at most once.

    For duplicate keys, the last member is the child and earlier ones are recorded in `shadowed`.
    Paths also match shadowed members, so that sensitive values in them are not missed. Members
    skipped by `child_pattern` are omitted.
    """

    def __init__(self, text: str, child_pattern: re.Pattern = _CHILD) -> None:
        self.text, self._next_child = text, child_pattern
        start = len(text) - len(text.lstrip())
        self.root = (start, start, len(text))
        self._scanned: dict[int, dict[str | int, Span]] = {}
        self.shadowed: dict[int, list[tuple[str, Span]]] = {}
        self._ends: dict[int, int] = {}

    def children(self, offset: int) -> dict[str | int, Span]:
        """Return the spans of the members or elements of the value that starts at `offset`."""
        if offset in self._scanned:
            return self._scanned[offset]
        text, end = self.text, offset + 1
        spans = self._scanned[offset] = {}
        while text[offset] in "{[" and (match := self._next_child.match(text, end)):
            key, (start, end) = match[2], match.span(3)
            if start == end:
                end = self._end_of(start)
            if key:
                key = json.loads(key) if "\\" in key else key[1:-1]
            if key in spans:
                self.shadowed.setdefault(offset, []).append((key, spans[key]))
            spans[len(spans) if key is None else key] = (match.start(1), start, end)
        return spans

    def find(self, path: Path, node: Span | None = None) -> tuple[list[Span], str]:
        """Return a path's matching spans and their raw text, with one array level per WILDCARD."""
        _, start, end = node = node or self.root
        if not path:
            return [node], self.text[start:end]
        segment = path[0]
        rest = path[1:]
        children = self.children(start)
        if segment is WILDCARD and self.text[start] == "[":
            matches = [self.find(rest, child) for child in children.values()]
            joined_values = ",".join(raw for _, raw in matches if raw)
            return [
                span for spans, _ in matches for span in spans
            ], f"[{joined_values}]"
        spans, raw = (
            self.find(rest, children[segment]) if segment in children else ([], "")
        )
        for key, shadowed_span in self.shadowed.get(start, ()):
            spans += self.find(rest, shadowed_span)[0] if key == segment else []
        return spans, raw

    def _end_of(self, offset: int) -> int:
        """Return a container's end offset, matching brackets on a stack if too deep to decode."""
        with suppress(RecursionError):
            decode = json.JSONDecoder(parse_int=str).raw_decode
            return self._ends.get(offset) or decode(self.text, offset)[1]
        stack, position = [offset], offset + 1
        while stack:
            position = _NEXT_BRACKET.match(self.text, position).end()
            if self.text[position - 1] in "[{":
                stack.append(position - 1)
            else:
                self._ends[stack.pop()] = position
        return position


def _apply_edits(
    text: str, edits: Sequence[PathEdit], child_pattern: re.Pattern
) -> str:
    scanner = _JsonScanner(text, child_pattern)
    splices = []
    for path, rewrite, shared in edits:
        spans, all_matches = scanner.find(path)
        shared_text = rewrite(all_matches) if shared and spans else None
        splices += [
            (start, end, shared_text or rewrite(text[start:end]))
            for _, start, end in spans
        ]
    return _apply_splices(text, splices)


def _remove_document_paths(text: str, paths: Sequence[Path]) -> str:
    scanner = _JsonScanner(text)
    spans = (span for path in paths for span in scanner.find(path)[0])
    return _apply_splices(text, ((key_start, end, "") for key_start, _, end in spans))


def _sanitize_document_keys(text: str) -> str:
    return _apply_splices(text, _iter_key_splices(_JsonScanner(text)))


def _iter_key_splices(scanner: _JsonScanner) -> Iterator[Splice]:
    stack = [0]
    while stack:
        seen_keys, offset = set(), stack.pop()
        reversed_children = sorted(
            scanner.children(offset).items(), key=lambda child: -child[1][0]
        )
        yield from (
            (key_start, end, "")
            for _, (key_start, _, end) in scanner.shadowed.get(offset, ())
        )
        for key, (key_start, start, end) in reversed_children:
            if isinstance(key, str):
                key = re.sub(r"\W", "_", key, flags=re.ASCII)
                if key in seen_keys:
                    yield key_start, end, ""
                    continue
                seen_keys.add(key)
                yield key_start, start, f'"{key}":'
            stack.append(start)


def _apply_splices(text: str, splices: Iterable[Splice]) -> str:
    """Replace ranges in a string. If ranges are nested, only the outermost is applied.

    An empty replacement removes a member from compact JSON, along with one adjacent comma.
    """
    parts, cursor = [], 0
    for start, end, replacement in sorted(splices):
        if start < cursor:
            continue
        parts += filter(None, (text[cursor:start], replacement))
        cursor = end
        if not replacement and text[end] == ",":
            cursor += 1
        elif not replacement:
            parts[-1] = parts[-1].removesuffix(",")
    return "".join(parts) + text[cursor:]
