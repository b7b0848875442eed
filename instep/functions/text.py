"""Case conversion, name normalization and other string expressions."""

import re
from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode has cased letters only in its first two planes.
_CASED_CODE_POINT_LIMIT = 0x20000

_CAMEL_CASE_BOUNDARY = r"(?<=[\p{Ll}\p{Nd}])(?=\p{Lu})"
_ACRONYM_BOUNDARY = r"(?<=\p{Lu})(?=\p{Lu}\p{Ll})"
_NON_ALPHANUMERIC = r"[^\p{L}\p{Nd}]+"


@cache
def simple_case_table(upper: bool) -> dict[int, str]:
    """Return Unicode's simple (one-to-one) case mapping as a table for `str.translate`.

    The full mapping expands some letters (ß to SS) and is context-sensitive (a word-final
    Σ). The simple mapping preserves string length, so it is safe for fixed-width sinks.
    """
    table = {}
    for char in map(chr, range(_CASED_CODE_POINT_LIMIT)):
        mapped = char.upper() if upper else char.lower()[0]
        if len(mapped) > 1:
            mapped = char.title()
        if len(mapped) == 1 and mapped != char:
            table[ord(char)] = mapped
    return table


def convert_case(text: Column, upper: bool) -> Column:
    """Convert a string to uppercase or lowercase, one code point at a time."""
    table = simple_case_table(upper)
    is_ascii = F.length(text) == F.octet_length(text)
    mapped = F.translate(text, "".join(map(chr, table)), "".join(table.values()))
    return F.when(is_ascii, F.upper(text) if upper else F.lower(text)).otherwise(mapped)


def snake_case(name: Column) -> Column:
    """Normalize a label to a column name: `HTTPStatus (v2)` becomes `http_status_v2`."""
    words = F.split(
        name, "|".join([_NON_ALPHANUMERIC, _CAMEL_CASE_BOUNDARY, _ACRONYM_BOUNDARY])
    )
    return F.lower(F.array_join(F.array_remove(words, ""), "_"))


def snake_case_key(key: Column) -> Column:
    """Convert a camelCase or PascalCase key to snake_case, preserving punctuation."""
    return F.lower(F.regexp_replace(key, "([a-z0-9])([A-Z])", "$1_$2"))


def snake_case_name(key: str) -> str:
    """Convert a Python string to snake_case using the same rule as `snake_case_key`."""
    return re.sub("([a-z0-9])([A-Z])", r"\1_\2", key).lower()


def truncate_utf8(text: Column, max_bytes: int) -> Column:
    """Truncate a string to at most `max_bytes` of UTF-8 without splitting a character."""
    lengths = range(max_bytes, max(max_bytes - 4, -1), -1)
    prefixes = (
        F.substring(text.cast("binary"), 1, length).cast("string") for length in lengths
    )
    truncated = F.coalesce(*map(F.try_validate_utf8, prefixes))
    return F.when(F.octet_length(text) <= max_bytes, text).otherwise(truncated)


def base64_text(data: Column) -> Column:
    """Encode bytes as padded base64 on a single line."""
    return F.replace(F.base64(data), F.lit("\r\n"))


def contains_term(text: Column, term: str) -> Column:
    """Check whether a string contains a literal term, ignoring case for ASCII letters only."""
    return text.rlike("(?i)" + re.escape(term))


def matches_glob(name: str, globs: Iterable[str]) -> bool:
    """Check whether a name matches any glob, case-sensitively. `*` is the only wildcard."""
    patterns = (".*".join(map(re.escape, glob.split("*"))) for glob in globs)
    return any(re.fullmatch(pattern, name, re.DOTALL) for pattern in patterns)
