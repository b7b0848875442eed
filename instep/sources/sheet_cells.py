"""Parse spreadsheet cells into typed values using field metadata."""

from collections.abc import Callable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from instep.functions import json_text, json_values
from instep.functions.times import whole

# Looks up a field option by name, as either a column of the joined row or a literal.
OptionGetter = Callable[[str], Column]

# Field types by column type. Numbers with no decimals map to int64, and unlisted types to utf8.
FIELD_TYPES = {
    "bool": ("checkbox",),
    "uint64": ("autoNumber",),
    "float64": ("number", "percent", "duration"),
    "timestamp": ("date", "dateTime"),
    "json": (
        "barcode",
        "count",
        "currency",
        "externalSyncSource",
        "multipleAttachments",
        "multipleLookupValues",
        "multipleRecordLinks",
        "multipleSelects",
        "rating",
        "rollup",
        "singleCollaborator",
    ),
}

# Spark patterns for the spreadsheet service's date formats. Other formats arrive as YYYY-MM-DD.
_DATE_PATTERNS = {"M/D/YYYY": "M/d/yyyy", "D/M/YYYY": "d/M/yyyy"}

# Stricter than Spark's parser, which also accepts signed years, uppercase AM/PM and hour 0 with AM/PM.
_DATE_CELL_PATTERN = r"(?:\d\d?/\d\d?/\d{4}|\d{4}-\d\d-\d\d)(?: \d\d:\d\d| (?:0?[1-9]|1[0-2]):\d\d[ap]m)?"


def infer_column_type(field_type: Column, decimals: Column) -> Column:
    """Map a field type to the data type of its column."""
    data_type = F.when((field_type == "number") & (decimals == 0), "int64")
    for type_name, field_types in FIELD_TYPES.items():
        data_type = data_type.when(field_type.isin(*field_types), type_name)
    return data_type.otherwise("utf8")


def resolve_time_zone(spark: SparkSession, zone: Column) -> Column:
    """Return the time zone name if Spark recognizes it, otherwise UTC."""
    java = spark._jvm.java
    zone_ids = java.lang.String.join(" ", java.time.ZoneId.getAvailableZoneIds())
    return F.when(
        F.array_contains(F.split(F.lit(zone_ids), " "), zone), zone
    ).otherwise("UTC")


def parse_cell_value(cell: Column, data_type: str, get_option: OptionGetter) -> Column:
    """Parse a cell as `data_type`. Currency values include their symbol, and ratings their maximum."""
    if data_type == "timestamp":
        return cell_time(json_values.read(cell), get_option)
    if data_type != "json":
        return json_values.read(cell, (), data_type)
    currency_json = json_text.object_from_values(
        {"symbol": get_option("symbol").cast("string")}
    )
    rating_json = json_text.object_from_values(
        {"max": get_option("max_rating").cast("int")}
    )
    value_json = json_text.object_from_documents({"value": cell})
    return (
        F.when(cell.isNull(), None)
        .when(
            get_option("field_type") == "currency",
            json_text.concat_objects(currency_json, value_json),
        )
        .when(
            get_option("field_type") == "rating",
            json_text.concat_objects(rating_json, value_json),
        )
        .otherwise(json_values.compact(cell))
    )


def cell_time(text: Column, get_option: OptionGetter) -> Column:
    """Parse a date as midnight UTC, or a datetime in the field's time zone.

    An ambiguous local time in a DST overlap resolves to the earlier instant. A time in a DST gap
    uses the offset before the transition. Returns null unless the text matches the format exactly.
    """
    date_format = F.lit("yyyy-MM-dd")
    for layout, pattern in _DATE_PATTERNS.items():
        date_format = F.when(get_option("date_layout") == layout, pattern).otherwise(
            date_format
        )
    has_time = get_option("field_type") == "dateTime"
    is_twelve_hour = get_option("time_layout") == "h:mma"
    time_format = (
        F.when(~has_time, "").when(is_twelve_hour, " h:mma").otherwise(" HH:mm")
    )
    zoned_text = F.concat(
        text, F.lit(" "), F.when(has_time, get_option("zone_name")).otherwise("UTC")
    )
    parsed = F.try_to_timestamp(
        zoned_text, F.concat(date_format, time_format, F.lit(" VV"))
    )
    return F.when(text.rlike(whole(_DATE_CELL_PATTERN)), parsed)
