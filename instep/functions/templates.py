"""`{{PLACEHOLDER}}` templates for snapshot labels and directory layouts."""

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from instep.functions.times import format_utc

_PLACEHOLDER = re.compile(r"\{\{(.*?)\}\}")

# The 1-based start position and length of each time placeholder in 'YYYY-MM-DD HH:MM'.
TIME_PLACEHOLDERS = {
    "YEAR": (1, 4),
    "MONTH": (6, 2),
    "DAY": (9, 2),
    "HOUR": (12, 2),
    "MINUTE": (15, 2),
}


def placeholders(template: str) -> list[str]:
    return _PLACEHOLDER.findall(template)


def render_partial(template: str, values: Mapping[str, str]) -> str:
    """Substitute the placeholders found in `values` and leave the rest unchanged."""
    return _PLACEHOLDER.sub(lambda match: values.get(match[1], match[0]), template)


def render(
    template: str, timestamp: Column, values: Mapping[str, Column] | None = None
) -> Column:
    """Render a template for each row. Time placeholders are zero-padded UTC timestamp fields."""
    values = values or {}
    parts = []
    for index, token in enumerate(_PLACEHOLDER.split(template)):
        if index % 2 == 0:
            parts.append(F.lit(token))
        elif token in values:
            parts.append(values[token])
        elif token in TIME_PLACEHOLDERS:
            parts.append(F.substring(format_utc(timestamp), *TIME_PLACEHOLDERS[token]))
        else:
            raise ValueError(f"unknown placeholder {token} in {template!r}")
    return F.concat(*parts)
