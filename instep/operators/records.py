"""Convert between typed tables and *records*.

Records hold rows from many tables in one DataFrame, each with a `table_name` and a JSON `payload`.
This lets schema-agnostic operations process any number of tables in a single pass.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from instep import model
from instep.frames import column, union_all
from instep.functions import json_text, json_values
from instep.functions.json_paths import parse_path
from instep.model import ColumnSpec, Table

# Maps the lineage columns of a typed table to their record field names.
RECORD_FIELDS = {
    model.SYNC_TIME: model.SYNC_TIME,
    model.SOURCE_NAME: model.SOURCE_NAME,
    model.ROW_ID: "row_id",
    model.PARENT_ID: "parent_id",
    model.SEQ: "seq",
    model.CLIENT_ID: "client_id",
    model.SYNC_ID: model.SYNC_ID,
}


def project_columns(fields: Column, columns: Iterable[ColumnSpec]) -> list[Column]:
    """Extract declared columns from a record's JSON fields, by path if set or else by name."""

    def extract_column(spec: ColumnSpec) -> Column:
        name, *path = parse_path(spec.path) if spec.path else [spec.name]
        return json_values.read(fields[str(name)], path, spec.data_type).alias(
            spec.name
        )

    return [extract_column(spec) for spec in columns]


def row_to_json(table: Table, column_names: Sequence[str]) -> Column:
    """Serialize columns as a compact JSON object, keeping nulls and nesting JSON columns.

    JSON columns must contain valid JSON; see `quote_invalid_json`.
    """
    json_columns = {
        name: column(name)
        for name in column_names
        if table.spec[name].data_type == "json"
    }
    base_object = json_text.object_from_values(
        {name: column(name) for name in column_names if name not in json_columns}
    )
    if not json_columns:
        return base_object
    return json_text.concat_objects(
        base_object, json_text.object_from_documents(json_columns)
    )


def quote_invalid_json(table: Table) -> Table:
    """Encode malformed values in JSON columns as JSON strings so that they can be nested."""

    def quote_if_invalid(text: Column) -> Column:
        return F.when(json_values.is_json(text), text).otherwise(json_text.quoted(text))

    json_columns = [
        spec.name for spec in table.spec.columns if spec.data_type == "json"
    ]
    return table.with_values(
        {name: quote_if_invalid(column(name)) for name in json_columns}
    )


def to_records(
    tables: Iterable[Table], raw_payload_column: str | None = None
) -> DataFrame:
    """Convert tables to records and union them. Lineage columns stay outside the payload.

    If a table has the JSON column named by `raw_payload_column`, it is used as the payload.
    """

    def convert_table(table: Table) -> DataFrame:
        lineage_columns = [
            F.col(c).alias(name) for c, name in RECORD_FIELDS.items() if c in table.spec
        ]
        data_columns = [name for name in table.spec.names if name not in RECORD_FIELDS]
        payload = (
            column(raw_payload_column)
            if raw_payload_column in data_columns
            else row_to_json(table, data_columns)
        )
        table_name = F.lit(table.name).alias("table_name")
        return quote_invalid_json(table).rows.select(
            table_name, *lineage_columns, payload.alias("payload")
        )

    return union_all(map(convert_table, tables))
