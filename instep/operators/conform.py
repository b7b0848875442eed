"""Conform a table's types and column names to what a sink supports, and restore types on read."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from instep.datatypes import element_type, is_record_type, spark_type
from instep.frames import column
from instep.functions.identifiers import uuid_from_bytes, uuid_to_bytes
from instep.functions.json_text import LOSSLESS_OPTIONS
from instep.functions.text import (
    base64_text,
    convert_case,
    simple_case_table,
    truncate_utf8,
)
from instep.functions.text_forms import unsigned
from instep.model import Table, TableSpec


@dataclass(frozen=True)
class TypeProfile:
    """The data types that a sink supports. Unsupported types are converted to a fallback type.

    Attributes:
        unsigned: if False, unsigned 64-bit integers become decimals.
        records: if False, structs and maps become JSON strings.
        lists: if False, lists become JSON strings.
        null_elements: if False, null elements are dropped from lists and cannot be restored.
        binary: if False, bytes become base64 strings.
        uuids: if False, UUIDs become 16-byte binary values; invalid UUIDs become null.
        booleans: if False, booleans become 0 and 1.
        intervals: if False, durations become strings.
    """

    unsigned: bool = True
    records: bool = True
    lists: bool = True
    null_elements: bool = True
    binary: bool = True
    uuids: bool = True
    booleans: bool = True
    intervals: bool = True

    def stored_type(self, data_type: str) -> str:
        """Return the sink's storage type for a declared type."""
        if item_type := element_type(data_type):
            return f"list<{self.stored_type(item_type)}>" if self.lists else "json"
        if is_record_type(data_type):
            return data_type if self.records else "json"
        is_supported, fallback_type = {
            "uint64_bits": (self.unsigned, "uint64"),
            "binary": (self.binary, "utf8"),
            "uuid": (self.uuids, "binary"),
            "bool": (self.booleans, "int16"),
            "duration": (self.intervals, "utf8"),
            "month_interval": (self.intervals, "utf8"),
        }.get(data_type, (True, data_type))
        return data_type if is_supported else fallback_type

    def stored_spec(self, spec: TableSpec) -> TableSpec:
        columns = [
            replace(c, data_type=self.stored_type(c.data_type)) for c in spec.columns
        ]
        return replace(spec, columns=columns)


@dataclass(frozen=True)
class NameProfile:
    """A sink's rules for normalizing column names."""

    max_bytes: int | None = None
    leading_underscores: bool = True
    upper_case: bool = False

    def fit(self, name: str) -> str:
        """Normalize a single column name."""
        if not self.leading_underscores:
            name = name.lstrip("_")
        if self.upper_case:
            name = name.translate(simple_case_table(upper=True))
        return name.encode()[: self.max_bytes].decode(errors="ignore")

    def fit_column(self, name: Column) -> Column:
        """Normalize names stored as column values, such as in a catalog table."""
        if not self.leading_underscores:
            name = F.ltrim(name, F.lit("_"))
        if self.upper_case:
            name = convert_case(name, upper=True)
        return truncate_utf8(name, self.max_bytes) if self.max_bytes else name


def conform_types(table: Table, profile: TypeProfile) -> Table:
    """Convert every column whose type the sink does not support."""
    spec = table.spec
    columns = [
        _to_sink_type(column(c.name), c.data_type, profile).alias(c.name)
        for c in spec.columns
    ]
    return Table(profile.stored_spec(spec), table.rows.select(columns))


def restore_types(df: DataFrame, spec: TableSpec, profile: TypeProfile) -> Table:
    """Convert columns from the sink's storage types back to their declared types."""
    columns = [
        _from_sink_type(column(c.name), c.data_type, profile).alias(c.name)
        for c in spec.columns
    ]
    return Table(spec, df.select(columns))


def conform_names(table: Table, profile: NameProfile) -> Table:
    """Apply the sink's naming rules to every column, raising an error on name collisions."""
    return table.rename({name: profile.fit(name) for name in table.spec.names})


def _to_sink_type(value: Column, data_type: str, profile: TypeProfile) -> Column:
    stored_type = profile.stored_type(data_type)
    item_type = element_type(data_type)
    if item_type and not profile.null_elements:
        value = F.array_compact(value)
    if stored_type == data_type:
        return value
    if stored_type == "json":
        return F.to_json(value, LOSSLESS_OPTIONS)
    if item_type:
        return F.transform(value, lambda item: _to_sink_type(item, item_type, profile))
    encode = {
        "uint64_bits": unsigned,
        "binary": base64_text,
        "uuid": uuid_to_bytes,
    }.get(data_type)
    return encode(value) if encode else value.cast(spark_type(stored_type))


def _from_sink_type(value: Column, data_type: str, profile: TypeProfile) -> Column:
    stored_type = profile.stored_type(data_type)
    item_type = element_type(data_type)
    if stored_type == data_type:
        return value.cast(spark_type(data_type))
    if stored_type == "json":
        return F.from_json(value, spark_type(data_type), LOSSLESS_OPTIONS)
    if item_type:
        return F.transform(
            value, lambda item: _from_sink_type(item, item_type, profile)
        )
    decode = {
        "uint64_bits": _to_signed_int64,
        "binary": F.unbase64,
        "uuid": uuid_from_bytes,
    }.get(data_type)
    return decode(value) if decode else value.cast(spark_type(data_type))


def _to_signed_int64(number: Column) -> Column:
    return (
        F.when(number > 2**63 - 1, number - F.expr(str(2**64)))
        .otherwise(number)
        .cast("bigint")
    )
