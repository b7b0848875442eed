"""Timestamp parsing and formatting, independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Options that make Spark's JSON and CSV codecs keep microseconds and write UTC.
EXACT_TIME_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Inclusive Unix time bounds for the years 1 to 9999.
MIN_UNIX_SECONDS = -62_135_596_800
MAX_UNIX_SECONDS = 253_402_300_799

# Length of the 'YYYY-MM-DD HH' prefix that identifies a period at each grain.
_GRAIN_WIDTHS = {"year": 4, "month": 7, "day": 10, "hour": 13}

_CLOCK = r"\d\d:\d\d:\d\d"
_FRACTION = r"(?:\.\d+)?"
_RFC_3339 = rf"\d{{4}}-\d\d-\d\dT{_CLOCK}{_FRACTION}(?:Z|[+-]\d\d:\d\d)"
_ZONELESS = rf"\d{{4}}-\d\d-\d\d(?: {_CLOCK})?"

_WEEKDAY = "(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun)"
_LONG_WEEKDAY = "(?:Monday|Tuesday|Wednesday|Thursday|Friday|Saturday|Sunday)"
_DAY = r"(?<day>\d\d)"
_PADDED_DAY = r"(?: (?=\d ))?(?<day>\d\d?)"
_MONTH = "(?<month>[A-Z][a-z]{2})"
_YEAR = r"(?<year>\d{4})"
_SHORT_YEAR = r"(?<year>\d\d)"
_TIME = f"(?<time>{_CLOCK})"
_SHORT_TIME = r"(?<time>\d\d:\d\d)"
_OFFSET = r"(?<offset>[+-]\d{4})"
_NO_OFFSET = "(?<offset>)"
_ZONE = "[A-Z]{3,5}"

# Formats with a month name, in order: RFC 822, RFC 850, RFC 1123, RFC 1123 with a numeric offset,
# Ruby, the Unix `date` command and ANSI C.
_TEXTUAL_DATE_PATTERNS = (
    f"{_DAY} {_MONTH} {_SHORT_YEAR} {_SHORT_TIME} {_ZONE}{_NO_OFFSET}",
    f"{_LONG_WEEKDAY}, {_DAY}-{_MONTH}-{_SHORT_YEAR} {_TIME} {_ZONE}{_NO_OFFSET}",
    f"{_WEEKDAY}, {_DAY} {_MONTH} {_YEAR} {_TIME} {_ZONE}{_NO_OFFSET}",
    f"{_WEEKDAY}, {_DAY} {_MONTH} {_YEAR} {_TIME} {_OFFSET}",
    f"{_WEEKDAY} {_MONTH} {_DAY} {_TIME} {_OFFSET} {_YEAR}",
    f"{_WEEKDAY} {_MONTH} {_PADDED_DAY} {_TIME} {_ZONE} {_YEAR}{_NO_OFFSET}",
    f"{_WEEKDAY} {_MONTH} {_PADDED_DAY} {_TIME} {_YEAR}{_NO_OFFSET}",
)


def utc(*parts: int) -> datetime:
    """Build a UTC datetime from year, month, day and optional time components."""
    return datetime(*parts, tzinfo=UTC)


def whole(pattern: str) -> str:
    """Anchor a regex to match the entire string. `$` would allow a trailing newline."""
    return rf"\A(?:{pattern})\z"


def parse_rfc3339(text: Column) -> Column:
    """Parse `2024-01-05T15:04:05.25+02:00`, cut to microseconds. Anything else gives null."""
    return F.when(text.rlike(whole(_RFC_3339)), text.try_cast("timestamp"))


def parse_timestamp(text: Column) -> Column:
    """Parse a timestamp in any common internet or Unix format. Any other input returns null.

    Time zone abbreviations are ambiguous, so they are treated as UTC, as is a missing zone.
    Weekdays are not validated against the date, and two-digit years map to 1969 through 2068.
    """
    padded_utc = F.concat(F.rpad(text, 19, " 00:00:00"), F.lit("Z"))
    return (
        F.when(text.rlike(whole(_RFC_3339)), text.try_cast("timestamp"))
        .when(text.rlike(whole(_ZONELESS)), padded_utc.try_cast("timestamp"))
        .otherwise(_parse_textual_date(text))
    )


def _parse_textual_date(text: Column) -> Column:
    """Normalize the field order, fill in a missing century or offset, and parse the result."""
    template = "${year} ${month} ${day} ${time} ${offset}"
    candidates = [
        F.when(text.rlike(pattern), F.regexp_replace(text, pattern, template))
        for pattern in map(whole, _TEXTUAL_DATE_PATTERNS)
    ]
    normalized = F.coalesce(*candidates)
    for regex, replacement in (
        (r"\A(?=(?:69|[7-9]\d) )", "19"),
        (r"\A(?=\d\d )", "20"),
        (r" \z", " Z"),
    ):
        normalized = F.regexp_replace(normalized, regex, replacement)
    return F.try_to_timestamp(normalized, F.lit("yyyy MMM d HH:mm[:ss] XX"))


def from_unix_seconds(seconds: Column) -> Column:
    """Convert Unix epoch seconds to a timestamp; null outside the years 1 to 9999."""
    return F.timestamp_seconds(
        F.when(seconds.between(MIN_UNIX_SECONDS, MAX_UNIX_SECONDS), seconds)
    )


def format_utc(timestamp: Column) -> Column:
    """Format a timestamp as `YYYY-MM-DD HH:MM:SS[.fraction]` in UTC."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch).cast(
        "string"
    )


def format_rfc3339(timestamp: Column) -> Column:
    """Format a timestamp as RFC 3339 in UTC, without trailing zeros in the fractional seconds."""
    return F.concat(
        F.replace(format_utc(timestamp), F.lit(" "), F.lit("T")), F.lit("Z")
    )


def format_period_column(timestamp: Column, grain: str, separator: str = "-") -> Column:
    """Format a timestamp as its UTC hour, day, month or year, such as `2024-03-01`."""
    period = F.substring(format_utc(timestamp), 1, _grain_width(grain))
    return F.translate(period, "- ", separator * 2)


def format_period(timestamp: datetime, grain: str) -> str:
    """Format a Python datetime the same way as `format_period_column`."""
    return timestamp.astimezone(UTC).isoformat("-")[: _grain_width(grain)]


def _grain_width(grain: str) -> int:
    if grain not in _GRAIN_WIDTHS:
        raise ValueError(
            f"grain must be one of {', '.join(_GRAIN_WIDTHS)}, not {grain!r}"
        )
    return _GRAIN_WIDTHS[grain]
