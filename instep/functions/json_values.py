"""Extract typed values from JSON without type coercion.

Spark's built-in readers coerce `"12"` to 12 and 12 to `"12"`. A type mismatch means the source has
changed or is broken, so here a mismatched value becomes null without affecting other columns.

A *value* is valid raw JSON text, exactly as received; JSON null maps to SQL null. Objects and
arrays are parsed one level at a time, so there is no size or depth limit and numbers keep their
full precision. Everything runs in the JVM.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from instep.datatypes import element_type, is_record_type, spark_type
from instep.functions import json_syntax
from instep.functions.identifiers import canonical_uuid
from instep.functions.json_syntax import apply_sql_lambda
from instep.functions.times import from_unix_seconds, parse_rfc3339, whole

Path = Sequence[str | int]

_WHITESPACE = " \t\n\r"
_SIGNED_TYPES = ("int8", "int16", "int32", "int64", "uint64_bits", "time")
_UNSIGNED_BITS = {"uint8": 8, "uint16": 16, "uint32": 32, "uint64": 64}

_COMPACT_SQL = rf"""text -> IF(
    contains(text, ' ') OR contains(text, char(10)) OR contains(text, char(9))
        OR contains(text, char(13)),
    regexp_replace(text, r'((?:{json_syntax.STRING}|(?>[^"\s]+))*+)\s*+', '$1'),
    text)"""

# Split a number into its sign, significant digits and decimal point position.
_NUMBER_PARTS_SQL = r"""text -> IF(text RLIKE r'\A-?\d', named_struct(
    'sign', IF(startswith(text, '-'), '-', ''),
    'digits', btrim(regexp_replace(text, r'[-.]|[eE].*', ''), '0'),
    'point', length(regexp_extract(text, r'\d+', 0))
        - length(replace(regexp_extract(text, r'\A-?([0.]*)'), '.'))
        + double(coalesce(nullif(regexp_extract(text, r'[eE](.*)'), ''), '0'))), NULL)"""
_TRUNCATE_NUMBER_SQL = """n -> CASE
    WHEN n.digits = '' OR n.point <= 0 THEN 0L
    WHEN n.point <= 19 THEN try_cast(n.sign || rpad(n.digits, int(n.point), '0') AS bigint) END"""
_CANONICAL_NUMBER_SQL = (
    "n -> IF(n.digits = '', '0', n.sign || '.' || n.digits || 'e' || n.point)"
)


def is_json(text: Column) -> Column:
    """Check whether a string is exactly one valid JSON value; false for null."""
    return apply_sql_lambda(json_syntax.IS_VALID_SQL, text)


def is_object(text: Column) -> Column:
    """Check whether a string is exactly one valid JSON object; false for null."""
    return is_json(text) & text.rlike(r"\A\s*\{")


def parse(text: Column) -> Column:
    """Validate and trim a single JSON value. Invalid JSON and JSON null return null."""
    return F.when(
        is_json(text), F.nullif(F.btrim(text, F.lit(_WHITESPACE)), F.lit("null"))
    )


def parse_object(text: Column) -> Column:
    """Parse a JSON object into its `members` map. Any other input returns null."""
    return members(F.when(is_json(text), text))


def parse_variant(text: Column) -> Column:
    """Parse JSON into a variant with Spark's parser, which is fast but rounds numbers.

    Returns null for invalid JSON, very large or deeply nested documents, and duplicate keys.
    """
    return apply_sql_lambda(json_syntax.PARSE_VARIANT_SQL, text)


def get_variant_string(variant: Column, path: Path) -> Column:
    """Extract the string at `path` from a variant; null if it is missing or not a string."""
    json_path = "".join(
        f"[{part}]" if isinstance(part, int) else f'["{part}"]' for part in path
    )
    # Any value can be cast to string, but only a string can be cast to binary.
    return F.try_variant_get(variant, f"${json_path}", "binary").cast("string")


def members(document: Column, path: Path = ()) -> Column:
    """Return the object at `path` as an ordered map of raw values; null if there is no object.

    For duplicate keys, the last value is kept.
    """
    return apply_sql_lambda(
        json_syntax.OBJECT_MEMBERS_SQL,
        _get_at_path(F.ltrim(document, F.lit(_WHITESPACE)), path),
    )


def elements(document: Column, path: Path = ()) -> Column:
    """Return the raw elements of the array at `path`; null if there is no array."""
    return apply_sql_lambda(
        json_syntax.ARRAY_ELEMENTS_SQL,
        _get_at_path(F.ltrim(document, F.lit(_WHITESPACE)), path),
    )


def compact(text: Column) -> Column:
    """Minify JSON by removing whitespace outside string literals."""
    return apply_sql_lambda(_COMPACT_SQL, text)


def read(document: Column, path: Path = (), data_type: str = "utf8") -> Column:
    """Extract the value at `path` as `data_type`; null if it is missing or has the wrong type.

    Each call re-parses the objects and arrays along its path, so call `members` once when reading
    several fields.
    """
    value = _get_at_path(document, path)
    if item_type := element_type(data_type):
        return F.transform(elements(value), lambda item: read(item, (), item_type))
    if is_record_type(data_type):
        return F.try_variant_get(F.parse_json(value), "$", data_type)
    if data_type == "json":
        return compact(value)
    if data_type in _SIGNED_TYPES or data_type.startswith(("float", "decimal")):
        return value.try_cast(spark_type(data_type))
    if data_type in _UNSIGNED_BITS:
        return _cast_unsigned(value, data_type)
    if data_type == "unix_time":
        return from_unix_seconds(value.try_cast("bigint"))
    if data_type == "bool":
        return apply_sql_lambda(
            "text -> CASE text WHEN 'true' THEN true WHEN 'false' THEN false END", value
        )
    text = apply_sql_lambda(json_syntax.UNQUOTE_SQL, value)
    if data_type in ("utf8", "inet", "mac"):
        return text
    return F.transform(F.array(text), lambda x: _cast_from_string(x, data_type))[0]


def truncated(value: Column) -> Column:
    """Truncate a number to an integer exactly; null for non-numbers and on 64-bit overflow."""
    return apply_sql_lambda(
        _TRUNCATE_NUMBER_SQL, apply_sql_lambda(_NUMBER_PARTS_SQL, value)
    )


def canonicalize(value: Column) -> Column:
    """Return a canonical string so equal values match regardless of formatting; null for null.

    A string, object or array that Spark's parser would reject or round is only minified.
    """
    may_round = F.regexp_replace(value, json_syntax.STRING, "").rlike(
        r"\d[eE]|[\d.]{38}"
    )
    reserialized = F.when(~may_round, F.to_json(F.try_parse_json(value)))
    return F.coalesce(
        apply_sql_lambda(
            _CANONICAL_NUMBER_SQL, apply_sql_lambda(_NUMBER_PARTS_SQL, value)
        ),
        reserialized,
        compact(value),
    )


def _get_at_path(value: Column, path: Path) -> Column:
    for part in path:
        if isinstance(part, int):
            value = F.get(apply_sql_lambda(json_syntax.ARRAY_ELEMENTS_SQL, value), part)
        else:
            value = apply_sql_lambda(json_syntax.OBJECT_MEMBERS_SQL, value)[part]
    return value


def _cast_unsigned(value: Column, data_type: str) -> Column:
    number = F.regexp_substr(value, F.lit(whole(r"\d+|-0"))).try_cast("decimal(20,0)")
    in_range = number <= F.expr(str(2 ** _UNSIGNED_BITS[data_type] - 1))
    return F.when(in_range, number.try_cast(spark_type(data_type)))


def _cast_from_string(text: Column, data_type: str) -> Column:
    if data_type == "uuid":
        return canonical_uuid(text)
    if data_type == "timestamp":
        return parse_rfc3339(text)
    if data_type == "date":
        return F.when(text.rlike(whole(r"\d{4}-\d\d-\d\d")), text.try_cast("date"))
    if data_type == "binary":
        return F.try_to_binary(text, F.lit("base64"))
    if data_type in ("duration", "month_interval"):
        return text.try_cast(spark_type(data_type))
    raise ValueError(f"type {data_type} cannot be read from JSON")
