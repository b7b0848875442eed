"""Spreadsheet source that discovers tables and schemas from field metadata.

Fields describe the columns of each sheet. Each record has a `record_id`, a `sheet_id` and `cells`,
a JSON object keyed by field name. Types come from the metadata only, never from cell values.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from instep.frames import collect_metadata, with_columns_evaluated_once, route
from instep.functions import json_values
from instep.functions.text import snake_case
from instep.model import (
    SOURCE_NAME,
    SYNC_METADATA_COLUMNS,
    SYNC_TIME,
    ColumnSpec,
    Table,
    TableSpec,
)
from instep.operators.lineage import SyncRun
from instep.operators.quarantine import (
    REJECT_REASON,
    build_quarantine_table,
    get_first_failure_reason,
)
from instep.session import map_concurrently
from instep.sources.sheet_cells import (
    cell_time,
    parse_cell_value,
    infer_column_type,
    resolve_time_zone,
)
from instep.sources.source import ExtractResult

# The data types stored in each value column of the long-format output.
_VALUE_COLUMNS = {
    "bool_value": ("bool",),
    "int_value": ("int64", "uint64"),
    "float_value": ("float64",),
    "text_value": ("utf8",),
    "json_value": ("json",),
}


def resolve_field_metadata(fields_df: DataFrame) -> DataFrame:
    """Add `table_name`, `column_name` and `data_type`, and resolve each field's type and time zone.

    Computed fields use their result type.
    """
    table_name = F.concat_ws(
        "__",
        F.lower("base_id"),
        snake_case(F.col("base_name")),
        snake_case(F.col("sheet_name")),
    )
    field_type = F.coalesce("result_type", "field_type")
    return fields_df.withColumns(
        {
            "table_name": table_name,
            "column_name": snake_case(F.col("field_name")),
            "field_type": field_type,
            "data_type": infer_column_type(field_type, F.col("decimals")),
            "zone_name": resolve_time_zone(fields_df.sparkSession, F.col("zone_name")),
        }
    )


def parse_typed_cells(records_df: DataFrame, fields_df: DataFrame) -> DataFrame:
    """Return one row per record and non-date field, with the value in the column for its type."""
    data_type = F.col("data_type")
    cell = F.col("cell")
    cells_df = _extract_cells(
        records_df, resolve_field_metadata(fields_df).where(data_type != "timestamp")
    )

    def parse_value(types: Sequence[str]) -> Column:
        return F.coalesce(
            *(F.when(data_type == t, parse_cell_value(cell, t, F.col)) for t in types)
        )

    values_df = cells_df.withColumns(
        {name: parse_value(types) for name, types in _VALUE_COLUMNS.items()}
    )
    has_value = F.greatest(*map(F.isnotnull, _VALUE_COLUMNS))
    return values_df.select(
        "record_id", "field_id", has_value.alias("filled"), *_VALUE_COLUMNS
    )


def parse_date_cells(records_df: DataFrame, fields_df: DataFrame) -> DataFrame:
    """Return one row per record and date field, with the raw `cell_text` and parsed `cell_time`."""
    cells_df = _extract_cells(
        records_df, resolve_field_metadata(fields_df).where("data_type = 'timestamp'")
    )
    text_df = cells_df.withColumn("cell_text", json_values.read(F.col("cell")))
    parsed_df = text_df.withColumn("cell_time", cell_time(F.col("cell_text"), F.col))
    return parsed_df.select("record_id", "field_id", "cell_text", "cell_time")


def compute_field_coverage(records_df: DataFrame, fields_df: DataFrame) -> DataFrame:
    """For each field, count its sheet's parseable `records` and how many have it `filled`."""
    return (
        _extract_cells(records_df, fields_df)
        .groupBy("field_id")
        .agg(
            F.count("*").alias("records"),
            F.count_if(F.col("cell").isNotNull()).alias("filled"),
        )
    )


def _extract_cells(records_df: DataFrame, fields_df: DataFrame) -> DataFrame:
    members = json_values.parse_object(F.col("cells"))
    return (
        with_columns_evaluated_once(
            records_df.dropDuplicates(["record_id"]), members=members
        )
        .where(F.col("members").isNotNull())
        .join(fields_df, "sheet_id")
        .withColumn("cell", F.try_element_at("members", "field_name"))
    )


@dataclass(frozen=True)
class _Sheet:
    sheet_id: str
    fields: Sequence[Row]
    spec: TableSpec


@dataclass(frozen=True)
class SheetSource:
    """A source that exposes each sheet as a typed table, keyed by record ID.

    Malformed records and records from sheets with no fields go to `sheet_records_quarantine`.
    """

    fields: DataFrame
    records: DataFrame
    run: SyncRun

    @property
    def specs(self) -> list[TableSpec]:
        return [sheet.spec for sheet in self._sheets]

    def extract(self, table_names: Sequence[str]) -> ExtractResult:
        spark = self.records.sparkSession
        sheet_id = F.col("sheet_id")
        selected_sheets = [
            sheet for sheet in self._sheets if sheet.spec.name in table_names
        ]
        selected_ids = [sheet.sheet_id for sheet in selected_sheets]
        excluded_ids = [
            sheet.sheet_id
            for sheet in self._sheets
            if sheet.sheet_id not in selected_ids
        ]
        checks = {
            "unknown sheet": ~sheet_id.isin(selected_ids),
            "cells are no JSON object": ~json_values.is_object(F.col("cells")),
        }
        records_df = self.records.where(~sheet_id.isin(excluded_ids)).hint(
            "rebalance", "sheet_id"
        )
        records_df = records_df.withColumn(
            REJECT_REASON, get_first_failure_reason(checks)
        )
        sheet_dfs, rejected_df, _ = route(
            records_df, F.when(F.isnull(REJECT_REASON), sheet_id), selected_ids
        )
        return ExtractResult(
            tables=map_concurrently(
                spark, lambda s: self._decode(sheet_dfs[s.sheet_id], s), selected_sheets
            ),
            completed=self.run.covering(spark, table_names),
            reports=[
                build_quarantine_table(
                    Table.of("sheet_records", rejected_df, sensitive=["cells"])
                )
            ],
            never_null=frozenset([SOURCE_NAME, SYNC_TIME, "record_id"]),
            is_staged=True,
        )

    @cached_property
    def _sheets(self) -> list[_Sheet]:
        fields = collect_metadata(resolve_field_metadata(self.fields), "sheet fields")
        fields.sort(key=lambda field: (field.sheet_id, field.field_id))
        fields_by_sheet = {
            key: list(group) for key, group in groupby(fields, lambda f: f.sheet_id)
        }
        table_names = _disambiguate_names(
            [(group[0].table_name, key) for key, group in fields_by_sheet.items()]
        )

        def build_spec(name: str, sheet_fields: list[Row]) -> TableSpec:
            names = _disambiguate_names(
                [(f.column_name, f.field_id) for f in sheet_fields], ["", "record_id"]
            )
            columns = [
                ColumnSpec(n, f.data_type)
                for n, f in zip(names, sheet_fields, strict=True)
            ]
            system_columns = [*SYNC_METADATA_COLUMNS, ColumnSpec("record_id")]
            return TableSpec(
                name, [*system_columns, *columns], ["record_id"], [SYNC_TIME]
            )

        return [
            _Sheet(sheet_id, sheet_fields, build_spec(name, sheet_fields))
            for name, (sheet_id, sheet_fields) in zip(
                table_names, fields_by_sheet.items(), strict=True
            )
        ]

    def _decode(self, records_df: DataFrame, sheet: _Sheet) -> Table:
        def parse_field(field: Row) -> Column:
            cell = F.try_element_at("members", F.lit(field.field_name))
            return parse_cell_value(
                cell, field.data_type, lambda option: F.lit(field[option])
            )

        parsed_df = records_df.withColumn(
            "members", json_values.members(F.col("cells"))
        )
        sync_metadata = [F.lit(self.run.sync_time), F.lit(self.run.source_name)]
        typed_df = parsed_df.select(
            *sync_metadata, "record_id", *map(parse_field, sheet.fields)
        )
        return Table(sheet.spec, typed_df.toDF(*sheet.spec.names))


def _disambiguate_names(
    name_id_pairs: Sequence[tuple[str, str]], reserved: Sequence[str] = ()
) -> list[str]:
    """Suffix each duplicate or reserved name with its ID."""
    name_counts = Counter([*reserved, *(name for name, _ in name_id_pairs)])
    return [
        f"{name}_{item_id}" if name_counts[name] > 1 else name
        for name, item_id in name_id_pairs
    ]
