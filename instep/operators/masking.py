"""Mask sensitive values by hashing them.

The hash is an unsalted SHA-256, so masked values can still be joined and counted. This also means
that low-cardinality values, such as postcodes, can be brute-forced; drop those columns instead.
"""

import hashlib
import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from instep.frames import column
from instep.functions.json_paths import PathEdit, edit_paths, edit_paths_by_group
from instep.model import ColumnSpec, Table, TableSpec
from instep.operators.columns import parse_column_targets


@dataclass(frozen=True)
class MaskFormat:
    """Format of a masked value: the hash prefixed with `marker`, or `{document_key: hash}`."""

    marker: str = "Redacted | "
    document_key: str = "redacted"

    def whole_column(self, spec: ColumnSpec) -> Column:
        """Mask a string, binary or JSON column, preserving its data type."""
        digest = F.sha2(column(spec.name), 256)
        if spec.data_type == "utf8":
            return F.concat(F.lit(self.marker), digest)
        if spec.data_type == "binary":
            return F.concat(F.lit(self.marker), digest).cast("binary")
        if spec.data_type == "json":
            return F.to_json(
                F.when(digest.isNotNull(), F.struct(digest.alias(self.document_key)))
            )
        raise ValueError(f"cannot mask column {spec.name} of type {spec.data_type}")

    def raw_value(self, raw_json: str) -> str:
        """Mask a nested value by hashing its raw JSON text, including quotes and escapes."""
        return json.dumps(self.marker + _sha256(raw_json))

    def string_value(self, raw_json: str) -> str:
        """Mask a nested string the same way as a string column. Other types are unchanged."""
        return (
            json.dumps(self.marker + _sha256(json.loads(raw_json)))
            if raw_json[0] == '"'
            else raw_json
        )

    def document_value(self, raw_json: str) -> str:
        """Mask a nested document the same way as a JSON column. Nulls are preserved."""
        return (
            raw_json
            if raw_json == "null"
            else f'{{{json.dumps(self.document_key)}:"{_sha256(raw_json)}"}}'
        )


DEFAULT_MASK = MaskFormat()


def obfuscate_columns(
    table: Table, columns: Sequence[str], mask: MaskFormat = DEFAULT_MASK
) -> Table:
    """Mask entire string, binary and JSON columns, or values at paths within JSON columns.

    Nulls are preserved. Within a document, all matches of a `#` wildcard path share one hash.
    """
    whole_columns, paths_by_column = parse_column_targets(table.spec, columns)
    masked_columns = {
        name: mask.whole_column(table.spec[name]) for name in whole_columns
    }
    for name, paths in paths_by_column.items():
        edits = [PathEdit(path, mask.raw_value, shared=True) for path in paths]
        masked_columns[name] = edit_paths(column(name), edits)
    scope = [name for name in table.spec.scope if name not in whole_columns]
    return (
        table.with_values(masked_columns).declare(scope=scope, concealed=True)
        if masked_columns
        else table
    )


def obfuscate_members(
    table: Table, document: str, members: Sequence[str], mask: MaskFormat = DEFAULT_MASK
) -> Table:
    """Mask string fields in a JSON column of undecoded rows, the same way as string columns."""
    edits = [PathEdit((name,), mask.string_value) for name in members]
    masked_table = table.with_values({document: edit_paths(column(document), edits)})
    return masked_table.declare(concealed=True)


def obfuscate_sensitive_columns(table: Table, mask: MaskFormat = DEFAULT_MASK) -> Table:
    """Mask the columns and JSON paths that the table's source declares sensitive."""
    return obfuscate_columns(table, table.spec.sensitive, mask)


def obfuscate_sensitive_records(
    records_df: DataFrame, specs: Iterable[TableSpec], mask: MaskFormat = DEFAULT_MASK
) -> DataFrame:
    """Mask sensitive fields in each record's `payload` using the spec for its `table_name`.

    All tables are processed in a single pass, before any of them is decoded or stored.
    """
    edits_by_table = {
        spec.name: _build_payload_edits(spec, mask) for spec in specs if spec.sensitive
    }
    masked_payload = edit_paths_by_group(
        F.col("table_name"), F.col("payload"), edits_by_table
    )
    return records_df.withColumn("payload", masked_payload)


def _build_payload_edits(spec: TableSpec, mask: MaskFormat) -> list[PathEdit]:
    maskers_by_type = {"utf8": mask.string_value, "json": mask.document_value}
    edits = []
    for sensitive_path in spec.sensitive:
        name, *nested_keys = sensitive_path.split(".")
        data_type = spec[name].data_type if name in spec else None
        if not nested_keys and data_type in maskers_by_type:
            edits.append(PathEdit((name,), maskers_by_type[data_type]))
        elif nested_keys and data_type == "json" and name not in spec.sensitive:
            edits.append(PathEdit((name, *nested_keys), mask.raw_value))
    return edits


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode(errors="replace")).hexdigest()
