"""Column expressions that manipulate JSON as text, in the JVM.

Parsing and re-serializing a document would reorder its keys and reformat its numbers, which changes
its hash and can lose precision. These expressions preserve every token they do not modify.
Unless noted otherwise, each expects valid JSON.
"""

import json
from collections.abc import Collection, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from instep.functions import json_values
from instep.functions.json_syntax import STRING
from instep.functions.json_values import compact
from instep.functions.times import EXACT_TIME_OPTIONS

# Options that make `to_json` keep null fields and write timestamps at full precision.
LOSSLESS_OPTIONS = {"ignoreNullFields": "false", **EXACT_TIME_OPTIONS}


def extract_nested_keys(text: Column) -> Column:
    """Return the distinct decoded keys at any depth, in code point order; null for invalid JSON."""
    key_pattern = rf'\G(?:(?>[^"]+)|{STRING}(?!\s*+:))*+({STRING})'
    joined_keys = F.array_join(F.regexp_extract_all(text, F.lit(key_pattern)), ",")
    keys = F.from_json(F.concat(F.lit("["), joined_keys, F.lit("]")), "array<string>")
    return F.when(json_values.is_json(text), F.sort_array(F.array_distinct(keys)))


def quoted(text: Column) -> Column:
    """Encode any string as a JSON string literal. Nulls are preserved."""
    return F.when(text.isNotNull(), F.btrim(F.to_json(F.array(text)), F.lit("[]")))


def strip_nul_from_values(text: Column) -> Column:
    """Remove U+0000 from string values but not from keys. Invalid JSON is returned unchanged."""

    def clean_token(token: Column) -> Column:
        without_nul = F.regexp_replace(token, r"(\\\\)|\\u0000", "$1")
        return F.when(token.endswith('"'), without_nul).otherwise(token)

    tokens = F.regexp_extract_all(text, F.lit(rf'{STRING}(?:\s*+:)?|[^"]++'), 0)
    needs_cleaning = text.contains("\\u0000") & json_values.is_json(text)
    return F.when(
        needs_cleaning, F.array_join(F.transform(tokens, clean_token), "")
    ).otherwise(text)


def object_from_values(values: Mapping[str, Column]) -> Column:
    """Serialize named columns as a JSON object."""
    fields = F.struct(*(value.alias(name) for name, value in values.items()))
    return F.to_json(fields, LOSSLESS_OPTIONS)


def object_from_documents(documents: Mapping[str, Column]) -> Column:
    """Nest JSON documents in a single object. SQL null becomes JSON null."""
    parts = [
        F.concat(
            F.lit(json.dumps(name) + ":"), F.coalesce(compact(text), F.lit("null"))
        )
        for name, text in documents.items()
    ]
    return F.concat(F.lit("{"), F.concat_ws(",", *parts), F.lit("}"))


def object_from_members(members: Column) -> Column:
    """Serialize a map of keys to raw JSON as a compact object. SQL null becomes JSON null."""

    def format_member(entry: Column) -> Column:
        return F.concat(
            quoted(entry["key"]), F.lit(":"), F.coalesce(entry["value"], F.lit("null"))
        )

    joined = F.array_join(F.transform(F.map_entries(members), format_member), ",")
    return compact(F.concat(F.lit("{"), joined, F.lit("}")))


def concat_objects(first: Column, second: Column) -> Column:
    """Append the members of `second` to `first`. Both must be compact, and `second` non-empty."""
    # Compact JSON contains no newlines, so a newline is a safe delimiter.
    joined = F.concat(F.lit("\n"), first, F.lit("\n"), second)
    without_empty = F.replace(joined, F.lit("\n{}\n"))
    return F.ltrim(F.replace(without_empty, F.lit("}\n{"), F.lit(",")), F.lit("\n"))


def drop_members(text: Column, keys: Collection[str]) -> Column:
    """Drop the given top-level keys from an object and return it as compact JSON.

    An object is only parsed if its text contains one of the keys, or an escape sequence that could
    encode one.
    """
    remaining = F.map_filter(json_values.members(text), lambda k, _: ~k.isin(*keys))
    may_contain_key = text.contains("\\")
    for key in keys:
        may_contain_key |= text.contains(f'"{key}"')
    return F.when(may_contain_key, object_from_members(remaining)).otherwise(
        compact(text)
    )
