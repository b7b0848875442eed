"""A sample table covering every column type, for sink round-trip tests."""

from datetime import date, timedelta
from decimal import Decimal

from instep.functions.times import utc
from tests.support import table

SAMPLE_VALUES_BY_TYPE = {
    "int8": -128,
    "int16": 32767,
    "int32": -(2**31),
    "int64": 2**63 - 1,
    "uint64": Decimal(2**64 - 1),
    "uint64_bits": -1,
    "float32": 0.25,
    "float64": 1e-7,
    "decimal(19,10)": Decimal("-1.0000000001"),
    "bool": False,
    "utf8": ' a,"b"\\\r\n\0é🙂 ',
    "binary": b"\0\xff" * 50,
    "uuid": "15540b63-271d-4113-af05-31700a319600",
    "inet": "192.0.2.0/24",
    "json": '{"a":[1,null]}',
    "date": date(1969, 12, 31),
    "timestamp": utc(2024, 3, 10, 2, 30, 0, 1),
    "time": 86_399_999_999_999,
    "duration": timedelta(days=1, microseconds=1),
    "list<utf8>": ["", None],
    "list<struct<id:bigint>>": [(None,)],
    "struct<id:bigint,at:timestamp>": (1, utc(2024, 1, 1, 0, 0, 0, 5)),
    "map<string,bigint>": [("k", 1)],
}


def all_types(spark):
    column_types = {"id": "int32"} | {
        f"column {n}": data_type for n, data_type in enumerate(SAMPLE_VALUES_BY_TYPE)
    }
    rows = [
        (1, *SAMPLE_VALUES_BY_TYPE.values()),
        (2, *[None] * len(SAMPLE_VALUES_BY_TYPE)),
    ]
    return table(spark, column_types, rows, "all_types", key=["id"])
