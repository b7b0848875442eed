"""Canonical string representations of values, for hashing and comparison with config values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from instep.datatypes import element_type, is_record_type
from instep.frames import column
from instep.functions import json_text, json_values
from instep.functions.text import base64_text
from instep.functions.times import format_rfc3339
from instep.model import ColumnSpec


def unsigned(bits: Column) -> Column:
    """Reinterpret a signed 64-bit integer as unsigned."""
    number = bits.cast("decimal(20,0)")
    return F.when(
        bits < 0, (number + F.expr(str(2**64))).cast("decimal(20,0)")
    ).otherwise(number)


def format_as_text(spec: ColumnSpec) -> Column:
    """Format a column as strings: RFC 3339 timestamps, compact JSON, base64 binary and so on.

    Nulls and invalid JSON return null. List columns raise `ValueError`.
    """
    value = column(spec.name)
    data_type = spec.data_type
    if element_type(data_type):
        raise ValueError(f"list column {spec.name} has no text form")
    if is_record_type(data_type):
        return F.to_json(value, json_text.LOSSLESS_OPTIONS)
    if data_type == "json":
        return F.when(json_values.is_json(value), json_values.compact(value))
    if data_type in ("timestamp", "unix_time"):
        return format_rfc3339(value)
    if data_type == "binary":
        return base64_text(value)
    if data_type in ("uuid", "mac"):
        return F.lower(value)
    if data_type == "inet":
        prefix = (
            F.when(value.contains("/"), "")
            .when(value.contains(":"), "/128")
            .otherwise("/32")
        )
        return F.concat(value, prefix)
    if data_type == "uint64_bits":
        return unsigned(value).cast("string")
    if data_type.startswith("float"):
        return F.regexp_replace(value.cast("string"), r"\.0\z", "")
    return value.cast("string")
