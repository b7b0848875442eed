"""Synthetic text and small document DataFrames for the corpus operator tests."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tests.support import frame, records

DOCUMENT_SCHEMA = "doc_id long, text string"

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu vé wo za".split()


def words(seed: int, count: int, syllables: Sequence[str] = _SYLLABLES) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(seed: int, count: int, syllables: Sequence[str] = _SYLLABLES) -> str:
    return " ".join(words(seed, count, syllables))


def tokenize_words(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of texts with sequential `doc_id` values starting at 0."""
    return frame(spark, DOCUMENT_SCHEMA, enumerate(texts))


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's intermediate or output columns."""
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in (*names, "odd.name")))


def index_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    rows = records(df)
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}
