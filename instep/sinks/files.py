"""Parquet, CSV and JSON Lines file sinks with a configurable directory layout."""

import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial
from urllib.parse import unquote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from instep.filesystem import HadoopDirectory, VersionedState, escape_folder_name
from instep.formats import Csv, FileFormat, Parquet
from instep.functions.templates import (
    TIME_PLACEHOLDERS,
    render_partial,
    placeholders,
    render,
)
from instep.model import SYNC_TIME, Table, TableSpec
from instep.operators.conform import conform_types
from instep.sources.files import FOLDER, list_files, read_folders

DEFAULT_MAX_ROWS_PER_FILE = 10_000

_LOADS_DIR = "_loads"
_PARTITION_SEGMENT_PATTERN = re.compile(r"([a-z]\w*)=((?:[\w-]|\{\{\w+\}\})+)")


def write_files(
    table: Table,
    folder: str,
    file_format: FileFormat,
    max_rows: int | None = DEFAULT_MAX_ROWS_PER_FILE,
) -> None:
    """Append a table to a folder, with up to `max_rows` rows per file, or as one file if None.

    Single-file output runs in a single task, regardless of table size.
    """
    df = _conform_to_format(table, file_format)
    if max_rows is None:
        df = df.repartition(1)
    _writer(df, file_format, max_rows).save(folder)


def write_into_folders(
    table: Table,
    root: str,
    folder: Column,
    file_format: FileFormat,
    max_rows: int = DEFAULT_MAX_ROWS_PER_FILE,
    load_id: str | None = None,
) -> None:
    """Append each row to the subfolder given by `folder`. Idempotent for a given `load_id`.

    Spark only supports `column=value` partition directories, so the whole load is staged first
    and the executors then move its files to their destinations. A retry reuses the completed
    staging write and moves any remaining files.
    """
    spark = table.rows.sparkSession
    root_dir = HadoopDirectory(spark, root)
    load_path = f"{_LOADS_DIR}/{load_id or uuid.uuid4().hex}"
    staging_state = VersionedState(root_dir, load_path)
    if staging_state.value is None:
        attempt_path = f"{load_path}/{uuid.uuid4().hex}"
        df = _conform_to_format(table, file_format).withColumn(FOLDER, folder)
        _writer(df, file_format, max_rows).partitionBy(FOLDER).save(
            f"{root}/{attempt_path}"
        )
        staging_state.save(attempt_path)

    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    paths_df = reader.load(f"{root}/{staging_state.value}").select(
        "_metadata.file_path"
    )
    moved_df = paths_df.mapInArrow(
        partial(_move_staged_files, root_dir.absolute_uri()), "moved long"
    )
    moved_df.write.format("noop").mode("append").save()


def _move_staged_files(
    root: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Move staged files to the folders given by their partition values, skipping any already moved."""
    fs, base_path = FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", root))
    for batch in batches:
        for uri in batch["file_path"].to_pylist():
            *attempt_dirs, partition, filename = (
                unquote(uri).rpartition(f"/{_LOADS_DIR}/")[2].split("/")
            )
            target_dir = f"{base_path}/{unquote(partition.partition('=')[2])}"
            source_path = "/".join(
                [base_path, _LOADS_DIR, *attempt_dirs, partition, filename]
            )
            fs.create_dir(target_dir)
            if not fs.get_file_info(f"{target_dir}/{filename}").is_file:
                fs.move(source_path, f"{target_dir}/{filename}")
        yield pa.record_batch({"moved": [len(batch)]})


def estimate_rows_per_file(table: Table, max_bytes: int) -> int:
    """Estimate how many rows fit in `max_bytes`, based on the average JSON-encoded row size."""
    (avg_row_bytes,) = table.rows.agg(
        F.avg(F.octet_length(F.to_json(F.struct("*"))))
    ).first()
    return max(1, int(max_bytes / (avg_row_bytes or 1)))


def escape_path_segment(name: Column) -> Column:
    """Escape a column value so that it forms a single, non-hidden path segment."""
    encoded = F.replace(F.url_encode(name), F.lit("*"), F.lit("%2A"))
    return F.regexp_replace(F.regexp_replace(encoded, r"\A_", "%5F"), r"\A\.", "%2E")


@dataclass(frozen=True)
class FileLake:
    """An append-only file store.

    Attributes:
        layout: output path template. Supports TABLE, TABLE_HYPHEN, FORMAT and SYNC_ID, plus YEAR,
            MONTH, DAY, HOUR and MINUTE of the row's sync time. Spark generates unique file names.
        max_rows: maximum rows per file; None writes one file per table.
        max_bytes: approximate maximum uncompressed file size. Requires an extra scan.
        write_empty: whether to write a schema-only file for an empty table.
    """

    spark: SparkSession
    root: str
    layout: str = "{{TABLE}}"
    file_format: FileFormat = Parquet()
    max_rows: int | None = DEFAULT_MAX_ROWS_PER_FILE
    max_bytes: int | None = None
    write_empty: bool = False
    sync_id: str = field(default_factory=lambda: str(uuid.uuid4()))

    def __post_init__(self) -> None:
        used_placeholders = set(placeholders(self.layout))
        if unknown := used_placeholders - {*self._known_values(""), *TIME_PLACEHOLDERS}:
            raise ValueError(
                f"unknown placeholder {', '.join(sorted(unknown))} in the layout"
            )
        if not used_placeholders & {"TABLE", "TABLE_HYPHEN"}:
            raise ValueError(
                "the layout must name the table, or tables would share folders"
            )
        if self.max_rows is None and used_placeholders & set(TIME_PLACEHOLDERS):
            raise ValueError("one file per table cannot be laid out by time")

    def check(self, specs: Sequence[TableSpec]) -> None:
        """Validate that every table has a sync time column if the layout uses time placeholders."""
        if set(placeholders(self.layout)) & set(TIME_PLACEHOLDERS):
            for spec in specs:
                spec.require(SYNC_TIME)

    def append(self, table: Table) -> None:
        """Append a table's rows as new files in the folders defined by the layout."""
        segments = self._levels(table.name)
        static_path = "/".join(
            [self.root, *(segment for segment in segments if not placeholders(segment))]
        )
        if table.rows.isEmpty():
            if self.write_empty:
                write_files(
                    Table.empty(self.spark, table.spec), static_path, self.file_format
                )
        elif any(map(placeholders, segments)):
            self._append_by_time(table, segments, self._rows_per_file(table))
        else:
            write_files(
                table, static_path, self.file_format, self._rows_per_file(table)
            )

    def read(self, spec: TableSpec) -> Table:
        """Read a table's files, adding a `_folder` column."""
        return read_folders(
            self.spark, self.root, spec, self.file_format, self._glob(spec.name)
        )

    def list_files(self, table_name: str) -> DataFrame:
        """Return the `_folder` of each file in a table."""
        return list_files(self.spark, self.root, self._glob(table_name))

    def _glob(self, table_name: str) -> str:
        """Build a glob matching the top-level folders that contain only this table's files."""
        depth = max(
            i
            for i, segment in enumerate(self.layout.split("/"), 1)
            if "{{TABLE" in segment
        )
        time_wildcards = dict.fromkeys(TIME_PLACEHOLDERS, "*")
        return render_partial(
            "/".join(self._levels(table_name)[:depth]), time_wildcards
        )

    def _rows_per_file(self, table: Table) -> int | None:
        if self.max_rows and self.max_bytes:
            return min(self.max_rows, estimate_rows_per_file(table, self.max_bytes))
        return self.max_rows

    def _append_by_time(self, table: Table, segments: list[str], max_rows: int) -> None:
        prefix_len = next(
            i for i, segment in enumerate(segments) if placeholders(segment)
        )
        base_path = "/".join([self.root, *segments[:prefix_len]])
        templates = segments[prefix_len:]
        if partition_cols := _to_partition_columns(templates, table.spec):
            df = _conform_to_format(table, self.file_format).withColumns(partition_cols)
            _writer(df, self.file_format, max_rows).partitionBy(*partition_cols).save(
                base_path
            )
        else:
            segment_cols = [
                F.coalesce(render(t, F.col(SYNC_TIME)), F.lit("none"))
                for t in templates
            ]
            folder = F.concat_ws("/", *segment_cols)
            write_into_folders(table, base_path, folder, self.file_format, max_rows)

    def _levels(self, table_name: str) -> list[str]:
        """Return the layout's path segments for a table, leaving time placeholders unresolved."""
        return render_partial(self.layout, self._known_values(table_name)).split("/")

    def _known_values(self, table_name: str) -> dict[str, str]:
        escaped_name = escape_folder_name(table_name)
        return {
            "TABLE": escaped_name,
            "TABLE_HYPHEN": escaped_name.replace("_", "-"),
            "FORMAT": self.file_format.extension,
            "SYNC_ID": self.sync_id,
        }


def _to_partition_columns(
    segments: list[str], spec: TableSpec
) -> dict[str, Column] | None:
    """Convert Hive-style segments like `year={{YEAR}}` to partition columns, avoiding file moves."""
    matches = [_PARTITION_SEGMENT_PATTERN.fullmatch(segment) for segment in segments]
    if not all(match and match[1] not in spec for match in matches):
        return None
    return {match[1]: render(match[2], F.col(SYNC_TIME)) for match in matches}


def _conform_to_format(table: Table, file_format: FileFormat) -> DataFrame:
    first_col, *other_cols = table.spec.columns
    if isinstance(file_format, Csv) and not other_cols and not first_col.not_null:
        raise ValueError(
            f"{table.name}: in CSV a lone null is a blank line, which readers skip"
        )
    return conform_types(table, file_format.profile).rows


def _writer(
    df: DataFrame, file_format: FileFormat, max_rows: int | None
) -> DataFrameWriter:
    writer = df.write.format(file_format.name).mode("append")
    return writer.options(
        **file_format.write_options(), maxRecordsPerFile=max_rows or 0
    )
