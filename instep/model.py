"""Table model: a DataFrame paired with the schema and metadata declared by its source."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from instep.datatypes import canonical_type, infer_declared_type, quote, spark_type

# Lineage columns. The underscore prefix distinguishes them from source columns.
SYNC_TIME = "_sync_time"
SOURCE_NAME = "_source_name"
SYNC_ID = "_sync_id"
SYNC_GROUP = "_sync_group_id"
ROW_ID = "_row_id"
PARENT_ID = "_parent_id"
CLIENT_ID = "_client_id"
SEQ = "_seq"

# Holds the raw text of a record that could not be decoded, in tables that retain malformed rows.
UNREADABLE_PAYLOAD = "_unreadable_payload"

# The TableSpec fields that reference columns by name.
_COLUMN_LIST_FIELDS = ("key", "version", "sensitive", "partition_by", "scope")


@dataclass(frozen=True)
class ColumnSpec:
    """The declared type and constraints of a column.

    Attributes:
        data_type: a type name from `instep.datatypes`.
        cursor: whether incremental loads resume from this column.
        path: the path to the value in a raw record, if it differs from the column name.
        members: for a JSON column, the declared types of its top-level keys.
        retired: whether the column was dropped from the source but is retained in the store.
    """

    name: str
    data_type: str = "utf8"
    not_null: bool = False
    unique: bool = False
    cursor: bool = False
    path: str | None = None
    members: Mapping[str, Any] | None = None
    retired: bool = False

    def __post_init__(self) -> None:
        object.__setattr__(self, "data_type", canonical_type(self.data_type))

    @property
    def spark_type(self) -> str:
        return spark_type(self.data_type)


SYNC_METADATA_COLUMNS = (ColumnSpec(SYNC_TIME, "timestamp"), ColumnSpec(SOURCE_NAME))
ID_COLUMNS = (ColumnSpec(ROW_ID, "uuid"), ColumnSpec(PARENT_ID, "uuid"))


@dataclass(frozen=True)
class TableSpec:
    """The declared schema and metadata of a table.

    Attributes:
        key: the primary key columns, in order. A table without a key is append-only.
        version: columns that order the versions of a key, so that a late-arriving row cannot
            overwrite a newer one. Without them the latest load takes precedence.
        parent: the table whose row ids are referenced by this table's parent ids.
        incremental: whether a run sends only new rows, so a missing row does not imply a delete.
        sensitive: columns, or `column.path` entries, that hold secrets.
        partition_by: the partition columns of the stored table.
        scope: the column, if any, whose values split a run's read into separate listings. Each
            completed listing marks only its own missing rows as stale.
        concealed: whether a step has masked or removed any of the table's data.
    """

    name: str
    columns: tuple[ColumnSpec, ...]
    key: tuple[str, ...] = ()
    version: tuple[str, ...] = ()
    parent: str | None = None
    incremental: bool = False
    sensitive: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    scope: tuple[str, ...] = ()
    concealed: bool = False

    def __post_init__(self) -> None:
        for field in ("columns", *_COLUMN_LIST_FIELDS):
            object.__setattr__(self, field, tuple(getattr(self, field)))
        if not self.columns:
            raise ValueError(f"table {self.name} would have no columns")
        name_counts = Counter(name.lower() for name in self.names)
        if duplicates := [name for name in self.names if name_counts[name.lower()] > 1]:
            raise ValueError(
                f"table {self.name} has colliding column names: {duplicates}"
            )
        self.require(*self.key, *self.version, *self.partition_by)

    def __contains__(self, name: str) -> bool:
        return name in self.names

    def __getitem__(self, name: str) -> ColumnSpec:
        self.require(name)
        return self.columns[self.names.index(name)]

    @property
    def names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def ddl(self) -> str:
        """The Spark schema as a DDL string."""
        return ", ".join(f"{quote(c.name)} {c.spark_type}" for c in self.columns)

    def require(self, *names: str) -> None:
        """Raise ValueError if any of the given columns is missing."""
        if missing := [name for name in names if name not in self]:
            raise ValueError(f"table {self.name} has no column {', '.join(missing)}")

    def with_only(self, columns: Sequence[ColumnSpec]) -> TableSpec:
        """Return a copy with only the given columns, dropping references to all others."""
        names = {column.name for column in columns}

        def filter_refs(refs: Sequence[str]) -> list[str]:
            return [
                ref for ref in refs if ref in names or ref.partition(".")[0] in names
            ]

        column_refs = {
            field: filter_refs(getattr(self, field)) for field in _COLUMN_LIST_FIELDS
        }
        return replace(self, columns=columns, **column_refs)

    def renamed(self, mapping: Mapping[str, str]) -> TableSpec:
        """Return a copy with columns renamed, updating the key and other column references."""

        def rename_ref(ref: str) -> str:
            column, dot, path = (ref, "", "") if ref in self else ref.partition(".")
            return mapping.get(column, column) + dot + path

        columns = [
            replace(column, name=rename_ref(column.name)) for column in self.columns
        ]
        column_refs = {
            field: map(rename_ref, getattr(self, field))
            for field in _COLUMN_LIST_FIELDS
        }
        return replace(self, columns=columns, **column_refs)

    def without_constraints(self) -> TableSpec:
        """Return a copy without the primary key or unique constraints."""
        return replace(
            self, key=(), columns=[replace(c, unique=False) for c in self.columns]
        )

    def to_dict(self) -> dict[str, Any]:
        return asdict(self)

    @classmethod
    def from_dict(cls, fields: Mapping[str, Any]) -> TableSpec:
        return cls(
            **{**fields, "columns": [ColumnSpec(**c) for c in fields["columns"]]}
        )


def get_ancestors(name: str, specs: Iterable[TableSpec]) -> list[TableSpec]:
    """Return the specs of a table's ancestors, nearest first."""
    unvisited = {spec.name: spec for spec in specs}
    chain = []
    while name in unvisited:
        chain.append(unvisited.pop(name))
        name = chain[-1].parent
    return chain[1:]


def get_incremental_table_names(specs: Sequence[TableSpec]) -> list[str]:
    """Return the names of incremental tables and their descendants, which a run loads partially."""
    return [
        spec.name
        for spec in specs
        if any(
            ancestor.incremental
            for ancestor in [spec, *get_ancestors(spec.name, specs)]
        )
    ]


@dataclass(frozen=True)
class Table:
    """A lazy DataFrame and its spec. Every method returns a new table without reading data."""

    spec: TableSpec
    rows: DataFrame

    @classmethod
    def of(
        cls,
        name: str,
        df: DataFrame,
        types: Mapping[str, str] | None = None,
        **spec_kwargs: Any,
    ) -> Table:
        """Create a table from a DataFrame; `types` overrides the types inferred from its schema."""
        types = types or {}
        columns = [
            ColumnSpec(
                field.name, types.get(field.name) or infer_declared_type(field.dataType)
            )
            for field in df.schema
        ]
        spec = TableSpec(name, columns, **spec_kwargs)
        spec.require(*types)
        return cls(spec, df)

    @classmethod
    def empty(cls, spark: SparkSession, spec: TableSpec) -> Table:
        null_exprs = [
            f"CAST(NULL AS {c.spark_type}) {quote(c.name)}" for c in spec.columns
        ]
        return cls(spec, spark.range(0).selectExpr(*null_exprs).limit(0))

    @property
    def name(self) -> str:
        return self.spec.name

    def declare(self, **changes: Any) -> Table:
        """Return a copy with the given spec attributes replaced."""
        return Table(replace(self.spec, **changes), self.rows)

    def with_rows(self, df: DataFrame) -> Table:
        return Table(self.spec, df)

    def where(self, condition: Column | str) -> Table:
        return self.with_rows(self.rows.where(condition))

    def select(self, *names: str) -> Table:
        """Select the given columns, in order."""
        spec = self.spec.with_only([self.spec[name] for name in names])
        return Table(spec, self.rows.selectExpr(*map(quote, names)))

    def with_values(self, values: Mapping[str, Column]) -> Table:
        """Replace the values of existing columns, keeping their declared types."""
        self.spec.require(*values)
        return self.with_rows(self.rows.withColumns(dict(values))) if values else self

    def with_columns(self, columns: Sequence[tuple[ColumnSpec, Column]]) -> Table:
        """Append columns; an existing column with the same name is replaced at its position."""
        specs = {c.name: c for c in self.spec.columns} | {c.name: c for c, _ in columns}
        values = {column.name: value for column, value in columns}
        return self.declare(columns=specs.values()).with_values(values)

    def with_column(self, column: ColumnSpec, value: Column) -> Table:
        return self.with_columns([(column, value)])

    def rename(self, mapping: Mapping[str, str]) -> Table:
        """Rename columns, preserving their order."""
        spec = self.spec.renamed(mapping)
        return Table(spec, self.rows.toDF(*spec.names))
