"""Copy-on-write storage for a Parquet table, as independently replaceable folders.

Rows are grouped into *parts* by partition values and key hash bucket. A write saves the changed
parts to new folders and then commits the table's manifest (`pointer`), which records its spec and
current folders. Any Parquet reader sees one row per key in those folders.
"""

import math
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from instep.datatypes import quote
from instep.filesystem import HadoopDirectory, VersionedState
from instep.frames import escape_partition_values, union_all, unescape_partition_values
from instep.model import Table, TableSpec
from instep.operators.merge import DELETED

_LOAD = "_load"
_PART = "_part"
_MAX_BUCKETS = 1 << 22

# Surrogate key for rows with a null key. These rows are written separately from the table's parts.
KEYLESS_ID = "_keyless_id"
_KEYLESS = "keyless"

# A function that adds the `_deleted` column to stored rows.
RowMarker = Callable[[DataFrame], DataFrame]


class PartitionBucket(NamedTuple):
    """Metadata for a folder holding the rows or tombstones of one hash bucket in one partition."""

    partition: str
    bucket: int
    buckets: int
    deleted: bool
    size: int


class StoredTable:
    """A snapshot of a table's manifest, with the write operations that produce its next version."""

    def __init__(
        self,
        spark: SparkSession,
        root: HadoopDirectory,
        table_path: str,
        buckets: int,
        bucket_bytes: int,
    ) -> None:
        self._spark = spark
        self._root = root
        self._data = f"{table_path}/data"
        self._pointer = VersionedState(root, f"{table_path}/pointer")
        self._bucket_bytes = bucket_bytes
        manifest = self._pointer.value or {
            "spec": None,
            "buckets": buckets,
            "parts": {},
        }
        self.spec = manifest["spec"] and TableSpec.from_dict(manifest["spec"])
        self._buckets = manifest["buckets"]
        self.parts = {
            folder: PartitionBucket(*fields)
            for folder, fields in manifest["parts"].items()
        }
        self._keyless: list[str] = []

    @property
    def live(self) -> list[str]:
        """The table's current data folders, excluding tombstones."""
        return [folder for folder, part in self.parts.items() if not part.deleted]

    def uri(self, folder: str) -> str:
        return f"{self._root.uri}/{self._data}/{folder}"

    def written_folders(self) -> list[str]:
        """List all written folders, including those the manifest no longer references."""
        return [
            folder
            for load_dir in self._root.names(self._data)
            for folder in self._list(load_dir)
        ]

    def rows(self) -> DataFrame:
        return self._scan(self.live)

    def rows_and_tombstones(self, folders: Collection[str]) -> DataFrame:
        return self._scan(folders, f"endswith({_PART}, 'deleted') AS {DELETED}")

    def keyless_rows(self) -> DataFrame:
        """Read the rows with a `KEYLESS_ID` that were written since the table was opened."""
        return self._scan(self._keyless)

    def touched(
        self, incoming_df: DataFrame | None, mark_deleted: RowMarker | None
    ) -> list[str] | None:
        """List folders that may contain an incoming key or that contain rows marked for deletion.

        Returns None if no rows to write or delete are found. Only part names are collected to the
        driver, never row data.
        """
        if not self.parts:
            return None if incoming_df is None else []
        is_single_part = (
            self.spec.key and self._buckets == 1 and not self.spec.partition_by
        )
        # `take` stops at the first non-empty partition, whereas `isEmpty` opens all of them.
        if is_single_part and incoming_df is not None and incoming_df.select().take(1):
            return list(self.parts)
        part_dfs = (
            []
            if incoming_df is None
            else [incoming_df.selectExpr(f"{self._place()} AS {_PART}")]
        )
        if mark_deleted and self.live:
            folder_expr = f"'{_LOAD}=' || {_LOAD} || '/{_PART}=' || {_PART} AS {_PART}"
            part_dfs.append(
                mark_deleted(self._scan(self.live, folder_expr))
                .where(DELETED)
                .select(_PART)
            )
        affected_parts = part_dfs and set(
            union_all(part_dfs).distinct().toArrow()[_PART].to_pylist()
        )
        if not affected_parts:
            return None

        # A key can move between partitions unless it includes all the partition columns.
        can_prune = set(self.spec.partition_by) <= set(self.spec.key)
        incoming_buckets = [
            name.split("-")
            for name in affected_parts
            if self.spec.key and "/" not in name
        ]
        affected_buckets = defaultdict(set)
        for num_buckets in {part.buckets for part in self.parts.values()}:
            for partition, bucket in incoming_buckets:
                affected_buckets[can_prune and partition, num_buckets].add(
                    int(bucket) % num_buckets
                )
        return [
            folder
            for folder, part in self.parts.items()
            if folder in affected_parts
            or part.bucket
            in affected_buckets[can_prune and part.partition, part.buckets]
        ]

    def adopt(self, spec: TableSpec) -> None:
        """Apply a compatible spec. A key change resets bucketing, as any folder may hold any key."""
        if self.spec and (self.spec.key, self.spec.version) != (spec.key, spec.version):
            self.forget_deleted()
        if self.spec and self.spec.key != spec.key:
            self.parts = {
                f: part._replace(bucket=0, buckets=1) for f, part in self.parts.items()
            }
        self.spec = spec

    def forget_deleted(self) -> None:
        self.parts = {folder: self.parts[folder] for folder in self.live}

    def rewrite(self, folders: Collection[str], df: DataFrame) -> None:
        """Replace `folders` with the rows of `df`, which must have a `_deleted` column, and commit.

        Oversized buckets are split immediately, so that the large write bears the cost rather
        than the next small one.
        """
        new_parts = self._write(folders, df)
        oversized = {
            f: part for f, part in new_parts.items() if part.size > self._bucket_bytes
        }
        if oversized and self.spec.key:
            target_buckets = max(
                2 * p.buckets * p.size / self._bucket_bytes for p in oversized.values()
            )
            doublings = math.ceil(
                math.log2(min(target_buckets, _MAX_BUCKETS) / self._buckets)
            )
            self._buckets <<= max(doublings, 0)
            self._write(oversized, self.rows_and_tombstones(oversized))
        self.publish()

    def publish(self) -> None:
        """Commit a new version of the manifest if it has changed."""
        self._pointer.update(
            {"spec": self.spec.to_dict(), "buckets": self._buckets, "parts": self.parts}
        )

    def _write(
        self, replaced_folders: Collection[str], df: DataFrame
    ) -> dict[str, PartitionBucket]:
        spec = self.spec
        buckets = self._buckets if self.spec.key else 1
        if not (spec.key and spec.version):
            df = df.where(f"NOT {DELETED}")
        tombstone_cols = {*spec.key, *spec.version, *spec.partition_by}
        data_cols = [name for name in df.columns if name not in (DELETED, KEYLESS_ID)]
        value_exprs = [
            quote(c) if c in tombstone_cols else f"IF({DELETED}, NULL, {quote(c)})"
            for c in data_cols
        ]
        part_expr = (
            f"{self._place()} || '-{buckets}-' || IF({DELETED}, 'deleted', 'rows')"
        )
        if KEYLESS_ID in df.columns:
            part_expr = f"IF({KEYLESS_ID} IS NULL, {part_expr}, '{_KEYLESS}')"
        bucketed_df = df.selectExpr(*value_exprs, part_expr).toDF(*data_cols, _PART)
        if buckets > 1:
            bucketed_df = bucketed_df.hint("rebalance", _PART)

        load_dir = f"{_LOAD}={self._pointer.edition + 1:010d}-{uuid.uuid4().hex[:12]}"
        writer = escape_partition_values(bucketed_df, spec.partition_by).write
        writer.partitionBy(_PART, *spec.partition_by).parquet(self.uri(load_dir))
        folders = self._list(load_dir)
        self._keyless += [folder for folder in folders if folder.endswith(_KEYLESS)]
        new_parts = {f: self._describe(f) for f in folders if f not in self._keyless}
        self.parts = {
            f: self.parts[f] for f in self.parts.keys() - set(replaced_folders)
        } | new_parts
        return new_parts

    def _place(self) -> str:
        """Build the SQL expression for a row's partition hash and bucket, such as `5F3A-12`."""

        def build_hash_expr(columns: Sequence[str]) -> str:
            casts = (
                f"CAST({quote(name)} AS {self.spec[name].spark_type})"
                for name in columns
            )
            return f"xxhash64({', '.join(casts)})" if columns else "0"

        bucket_expr = (
            f"pmod({build_hash_expr(self.spec.key)}, {self._buckets})"
            if self._buckets > 1
            else "0"
        )
        return f"hex({build_hash_expr(self.spec.partition_by)}) || '-' || {bucket_expr}"

    def _list(self, load_dir: str) -> list[str]:
        names = self._root.names(f"{self._data}/{load_dir}")
        return [f"{load_dir}/{name}" for name in names if name.startswith(f"{_PART}=")]

    def _describe(self, folder: str) -> PartitionBucket:
        partition, bucket, buckets, kind = folder.rpartition("=")[2].split("-")
        size = self._root.size(f"{self._data}/{folder}")
        return PartitionBucket(
            partition, int(bucket), int(buckets), kind == "deleted", size
        )

    def _scan(self, folders: Collection[str], *extra_exprs: str) -> DataFrame:
        """Read folders with the current schema; columns added after they were written are null."""
        if folders:
            reader = self._spark.read.schema(
                f"{self.spec.ddl}, {_LOAD} string, {_PART} string"
            )
            df = reader.option("basePath", self.uri("")).parquet(
                *map(self.uri, folders)
            )
            df = unescape_partition_values(df, self.spec.partition_by)
        else:
            empty_df = Table.empty(self._spark, self.spec).rows
            df = empty_df.selectExpr("*", f"'' AS {_LOAD}", f"'' AS {_PART}")
        return df.selectExpr(*map(quote, self.spec.names), *extra_exprs)
