"""Ingestion jobs for a spreadsheet service, with schemas derived from field metadata."""

from pyspark.sql import DataFrame, SparkSession

from instep.jobs.datasets import SHEET_FIELDS, SHEET_RECORDS, Landed, open_warehouse
from instep.operators.lineage import SyncRun
from instep.plans.destination import Destination
from instep.plans.sync import sync
from instep.sources import sheets


def sync_sheet_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each sheet into its own typed table, deriving column names and types from its fields.

    Returns each field's table, column and data type, and the number of records that populate it.
    """
    landing = Landed(spark, data_dir)
    fields_df = landing.rows(SHEET_FIELDS)
    records_df = landing.rows(SHEET_RECORDS)
    source = sheets.SheetSource(fields_df, records_df, SyncRun("sheets"))
    sync(spark, [source], [Destination(open_warehouse(spark, output_dir))])

    metadata_df = sheets.resolve_field_metadata(fields_df)
    columns_df = metadata_df.select(
        "field_id", "table_name", "column_name", "data_type"
    )
    return columns_df.join(
        sheets.compute_field_coverage(records_df, fields_df), "field_id", "left"
    ).fillna(0)


def normalize_sheet_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse non-date cells into typed values using field metadata, one row per record and field."""
    landing = Landed(spark, data_dir)
    return sheets.parse_typed_cells(
        landing.rows(SHEET_RECORDS), landing.rows(SHEET_FIELDS)
    )


def normalize_sheet_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each date cell using its field's date format and time zone."""
    landing = Landed(spark, data_dir)
    return sheets.parse_date_cells(
        landing.rows(SHEET_RECORDS), landing.rows(SHEET_FIELDS)
    )
