"""Mappings between source-declared types and Spark types.

A declared type can be more specific than its Spark type: `json` and `uuid` are both strings, but
are masked, compared and exported differently. Any type name not listed here is treated as Spark
DDL, such as `decimal(19,4)` or `struct<id:bigint>`.
"""

import re

from pyspark.sql.types import ArrayType, DataType, MapType, StructType

# Declared types that map one-to-one to a Spark type.
NATIVE_TYPES = {
    "bool": "boolean",
    "int8": "tinyint",
    "int16": "smallint",
    "int32": "int",
    "int64": "bigint",
    "float32": "float",
    "float64": "double",
    "utf8": "string",
    "binary": "binary",
    "date": "date",
    "timestamp": "timestamp",
    "duration": "interval day to second",
    "month_interval": "interval year to month",
}

# Declared types stored as a wider or more general Spark type.
TAGGED_TYPES = {
    "uint8": "smallint",
    "uint16": "int",
    "uint32": "bigint",
    "uint64": "decimal(20,0)",
    "uint64_bits": "bigint",  # unsigned counter; appears negative when the high bit is set
    "float16": "float",
    "uuid": "string",
    "inet": "string",
    "mac": "string",
    "json": "string",
    "time": "bigint",  # nanoseconds since midnight
    "unix_time": "timestamp",  # sent as integer seconds since the Unix epoch
}

# Arrow types whose widths and units Spark does not distinguish. Nanoseconds are truncated.
TYPE_ALIASES = {
    "large_utf8": "utf8",
    "large_binary": "binary",
    "fixed_size_binary": "binary",
    "date32": "date",
    "date64": "date",
    "time32": "time",
    "time64": "time",
    "day_time_interval": "duration",
    "month_day_nano_interval": "struct<months:int,days:int,nanos:bigint>",
}

MAX_DECIMAL_PRECISION = 38

_SPARK_TYPES = NATIVE_TYPES | TAGGED_TYPES
_DECLARED_TYPES = {ddl: name for name, ddl in NATIVE_TYPES.items()}


def quote(name: str) -> str:
    """Backtick-quote a column name so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def element_type(data_type: str) -> str | None:
    """Return `T` for `list<T>`, and None for any other type."""
    return data_type[len("list<") : -1] if data_type.startswith("list<") else None


def is_record_type(data_type: str) -> bool:
    """Return whether the type is a struct or a map."""
    return data_type.startswith(("struct<", "map<"))


def canonical_type(data_type: str) -> str:
    """Resolve aliases and strip units, as in `timestamp[ms]`. Oversized decimals become `utf8`."""
    if element := element_type(data_type):
        return f"list<{canonical_type(element)}>"
    if precision_match := re.match(r"decimal\((\d+)", data_type):
        return data_type if int(precision_match[1]) <= MAX_DECIMAL_PRECISION else "utf8"
    name = re.sub(r"\[[^]]*]\Z", "", data_type)
    return TYPE_ALIASES.get(name, name)


def spark_type(data_type: str) -> str:
    """Return the Spark DDL of a declared type."""
    if element := element_type(data_type):
        return f"array<{spark_type(element)}>"
    return _SPARK_TYPES.get(data_type, data_type)


def infer_declared_type(data_type: DataType) -> str:
    """Infer a declared type from the Spark type alone."""
    if isinstance(data_type, ArrayType):
        return f"list<{infer_declared_type(data_type.elementType)}>"
    ddl = _to_ddl(data_type)
    return _DECLARED_TYPES.get(ddl, ddl)


def _to_ddl(data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        fields = ",".join(
            f"{quote(field.name)}:{_to_ddl(field.dataType)}" for field in data_type
        )
        return f"struct<{fields}>"
    if isinstance(data_type, MapType):
        return f"map<{_to_ddl(data_type.keyType)},{_to_ddl(data_type.valueType)}>"
    if isinstance(data_type, ArrayType):
        return f"array<{_to_ddl(data_type.elementType)}>"
    return data_type.simpleString()
