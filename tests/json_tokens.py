"""A simple, unoptimized reference implementation for testing the library's JSON editing.

A document is stored as a list of tokens, including whitespace. Every value is indexed by its full path.
"""

import hashlib
import json
import re
from collections.abc import Callable

from tests.support import INVALID, decode

TOKEN_PATTERN = re.compile(r'"(?:[^"\\]|\\.)*+"|\s+|[][{}:,]|[^][{}:,"\s]+')


class TokenizedJson:
    def __init__(self, text: str) -> None:
        self.tokens = TOKEN_PATTERN.findall(text)
        self.values: dict[tuple, tuple[int, int, int]] = {}
        self._places = (i for i, token in enumerate(self.tokens) if not token.isspace())
        start = next(self._places)
        self._visit((), start, start)

    def _visit(self, path: tuple, entry_start: int, value_start: int) -> None:
        last, count = value_start, 0
        while self.tokens[value_start] in "[{" and self.tokens[last] not in "]}":
            last = child_start = next(self._places)
            if self.tokens[child_start] in "]}":
                break
            segment, child_value_start = count, child_start
            if self.tokens[value_start] == "{":
                next(self._places)
                segment = json.loads(self.tokens[child_start])
                child_value_start = next(self._places)
            self._visit((*path, segment), child_start, child_value_start)
            last, count = next(self._places), count + 1
        self.values[path] = (entry_start, value_start, last + 1)

    def raw(self, path: tuple) -> str:
        return "".join(self.tokens[slice(*self.values[path][1:])])

    def matches(self, pattern: tuple) -> list[tuple]:
        def matches_segment(selector, segment) -> bool:
            return isinstance(segment, int) if selector == "#" else selector == segment

        return [
            p
            for p in self.values
            if len(p) == len(pattern) and all(map(matches_segment, pattern, p))
        ]

    def nested_raw(self, pattern: tuple) -> str | None:
        """Return the raw JSON of the matches, nested in one array level per `#` wildcard."""
        if "#" not in pattern:
            return self.raw(pattern) if pattern in self.values else None
        prefix, suffix = (
            pattern[: pattern.index("#")],
            pattern[pattern.index("#") + 1 :],
        )
        if prefix not in self.values or not self.raw(prefix).startswith("["):
            return None
        elements = (
            self.nested_raw(path + suffix)
            for path in sorted(self.matches((*prefix, "#")))
        )
        return "[" + ",".join(filter(None, elements)) + "]"


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def replace_matches(
    text: str | None, pattern: tuple, rewrite: Callable[[str], str]
) -> str | None:
    """Replace each match with the result of `rewrite` on the combined raw JSON of all matches."""
    if decode(text) is INVALID:
        return text
    document = TokenizedJson(text)
    matched_json = document.nested_raw(pattern)
    for path in document.matches(pattern):
        _, start, end = document.values[path]
        document.tokens[start:end] = [rewrite(matched_json)] + [""] * (end - start - 1)
    return "".join(document.tokens)


def mask_matches(text: str | None, *patterns: tuple) -> str | None:
    for pattern in patterns:
        text = replace_matches(text, pattern, lambda raw: f'"Redacted | {sha256(raw)}"')
    return text


def removed(text: str | None, *patterns: tuple) -> str | None:
    """Remove the matches and minify the JSON, dropping all commas and reinserting required ones."""
    if decode(text) is INVALID:
        return text
    document = TokenizedJson(text)
    spans = [
        document.values[path]
        for pattern in patterns
        for path in document.matches(pattern)
    ]
    result = ""
    for index, token in enumerate(document.tokens):
        if (
            token.isspace()
            or token == ","
            or any(start <= index < end for start, _, end in spans)
        ):
            continue
        needs_comma = (
            result and result[-1] not in "[{:" and token not in ("]", "}", ":")
        )
        result += "," + token if needs_comma else token
    return result
