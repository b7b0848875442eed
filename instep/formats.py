"""File formats with read and write options configured for lossless round trips."""

import uuid
from dataclasses import dataclass
from typing import ClassVar

from instep.functions.json_text import LOSSLESS_OPTIONS
from instep.functions.times import EXACT_TIME_OPTIONS
from instep.operators.conform import TypeProfile


@dataclass(frozen=True)
class Parquet:
    """Parquet, using format version `v1` or `v2`."""

    compression: str = "snappy"
    version: str = "v1"
    row_group_bytes: int = 128 << 20

    name: ClassVar[str] = "parquet"
    extension: ClassVar[str] = "parquet"
    profile: ClassVar[TypeProfile] = TypeProfile()

    def write_options(self) -> dict[str, str]:
        return {
            "compression": self.compression,
            "parquet.writer.version": self.version,
            "parquet.block.size": str(self.row_group_bytes),
        }

    def read_options(self) -> dict[str, str]:
        return {}


@dataclass(frozen=True)
class Csv:
    """RFC 4180 CSV. Null is written as an empty field and an empty string as a pair of quotes.

    Without a header, a U+FEFF at the very start of a file is read as a byte order mark and lost.
    """

    delimiter: str = ","
    header: bool = True
    gzip: bool = False

    name: ClassVar[str] = "csv"
    profile: ClassVar[TypeProfile] = TypeProfile(
        records=False, lists=False, binary=False
    )

    @property
    def extension(self) -> str:
        return "csv.gz" if self.gzip else "csv"

    def write_options(self) -> dict[str, str]:
        return self._dialect() | {"compression": "gzip" if self.gzip else "none"}

    def read_options(self) -> dict[str, str]:
        # Spark replaces empty fields with `nullValue`, then reads every field equal to it as null.
        # Distinguishing empty strings from nulls therefore needs a sentinel that no file contains.
        # `charToEscapeQuoteEscaping` defaults to U+0000, which the parser would drop from the data.
        return self._dialect() | {
            "nullValue": uuid.uuid4().hex,
            "charToEscapeQuoteEscaping": '"',
            "multiLine": "true",
            "mode": "FAILFAST",
        }

    def _dialect(self) -> dict[str, str]:
        return EXACT_TIME_OPTIONS | {
            "sep": self.delimiter,
            "header": str(self.header).lower(),
            "escape": '"',
            "lineSep": "\n",
            "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false",
        }


@dataclass(frozen=True)
class JsonLines:
    """One JSON object per line. JSON columns are stored as strings to preserve malformed values."""

    gzip: bool = False

    name: ClassVar[str] = "json"
    profile: ClassVar[TypeProfile] = TypeProfile()

    @property
    def extension(self) -> str:
        return "json.gz" if self.gzip else "json"

    def write_options(self) -> dict[str, str]:
        return LOSSLESS_OPTIONS | {"compression": "gzip" if self.gzip else "none"}

    def read_options(self) -> dict[str, str]:
        return EXACT_TIME_OPTIONS | {"mode": "FAILFAST"}


FileFormat = Parquet | Csv | JsonLines
