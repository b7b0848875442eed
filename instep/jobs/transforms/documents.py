"""Transforms on nested values in JSON columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from instep.frames import stage
from instep.functions import json_text, json_values
from instep.functions.json_paths import parse_path
from instep.functions.times import parse_timestamp
from instep.jobs.datasets import INSTANCES, MESSAGES, Landed, open_warehouse
from instep.model import ColumnSpec, Table, TableSpec
from instep.operators import casing, cleaning, flatten, masking
from instep.operators.children import explode_child_table
from instep.operators.columns import remove_columns
from instep.operators.merge import get_latest_rows
from instep.operators.records import project_columns
from instep.sources.feed import inserts

PRIVATE_TAG_PATHS = ("tags.owner", r"tags.deploy\.example/last-applied")
ENV_VALUES_PATH = "details.containers.#.env.#.value"
FIRST_ALARM_PATH = "details.monitoring.alarms.0"

DETAIL_TYPES = {
    "core_count": "int64",
    "cpu_credits": "float64",
    "disk_optimized": "bool",
    "host_id": "uuid",
    "image_id": "utf8",
    "monitoring": {"mode": "utf8", "interval": "int64", "alarms": ["utf8"]},
}

CONTAINERS = TableSpec(
    "containers", [ColumnSpec("name"), ColumnSpec("first_variable", path="env.0.name")]
)


def mask_json_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask owners, deployment settings and environment values in the instances' JSON columns."""
    paths = [*PRIVATE_TAG_PATHS, FIRST_ALARM_PATH, ENV_VALUES_PATH]
    return masking.obfuscate_columns(_read_json_documents(spark, data_dir), paths).rows


def mask_sensitive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask each insert record in the feed, only in the fields its table declares sensitive."""
    landing_zone = Landed(spark, data_dir)
    records_df = inserts(landing_zone.spread_table(MESSAGES).rows).select(
        "seq", "table_name", "payload"
    )
    return masking.obfuscate_sensitive_records(
        records_df, landing_zone.declared_tables()
    )


def remove_json_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove keys and array elements from the instances' JSON columns and compact the result."""
    alarm_paths = [FIRST_ALARM_PATH, "details.monitoring.alarms.1"]
    paths = [*PRIVATE_TAG_PATHS, "details.booted", *alarm_paths, ENV_VALUES_PATH]
    return remove_columns(_read_json_documents(spark, data_dir), paths).rows


def change_case_json_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change the case of the strings at selected JSON paths, then extract them as columns."""
    instances = casing.lowercase(_read_json_documents(spark, data_dir), ["tags.env"])
    instances = casing.uppercase(
        instances, ["details.monitoring.mode", FIRST_ALARM_PATH]
    )
    rows = _with_json_strings(instances.rows, "tags", env="env")
    detail_paths = {
        "monitoring_mode": "monitoring.mode",
        "first_alarm": "monitoring.alarms.0",
    }
    return _with_json_strings(rows, "details", **detail_paths)


def flatten_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add a typed column for each declared key in `details`, regardless of key naming convention.

    Values that are not JSON objects produce nulls and are recorded in `unflattened_documents`.
    """
    instances = Landed(spark, data_dir).spread_table(INSTANCES).select("seq", "details")
    flattened = flatten.flatten_json(
        instances, {"details": DETAIL_TYPES}, list_defects=True
    )
    rows = stage(flattened.rows).withColumnRenamed("_details_defect", "reason")
    invalid_df = rows.where("reason IS NOT NULL").select("seq", "reason")
    open_warehouse(spark, output_dir).replace(
        Table.of("unflattened_documents", invalid_df)
    )
    return rows.drop("reason")


def flatten_json_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the instances' mixed-format boot times into a timestamp column."""
    instances = flatten.flatten_json(
        _read_json_documents(spark, data_dir), {"details": {"booted": "utf8"}}
    )
    boot_times_df = instances.rows.selectExpr("seq", "details__booted AS booted_text")
    return boot_times_df.withColumn(
        "details__booted", parse_timestamp(F.col("booted_text"))
    )


def expand_containers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the containers in each instance's latest `details` into a child table."""
    instances = Landed(spark, data_dir).table(INSTANCES).where("arn IS NOT NULL")
    parents = get_latest_rows(instances.select("arn", "seq", "account_id", "details"))
    return explode_child_table(
        parents, CONTAINERS, "details.containers", ["arn", "account_id"]
    ).rows


def sanitize_json_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sanitize every JSON key for SQL engines and list each document's resulting keys."""
    return cleaning.sanitize_json_keys(
        _read_json_documents(spark, data_dir)
    ).rows.select(
        "*",
        F.array_join(json_text.extract_nested_keys(F.col("tags")), ",").alias(
            "tag_keys"
        ),
        F.array_join(json_text.extract_nested_keys(F.col("details")), ",").alias(
            "detail_keys"
        ),
    )


def strip_nul(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip U+0000, which databases reject, from the instances' string, array and JSON values."""
    instances = Landed(spark, data_dir).table(INSTANCES)
    cleaned = cleaning.strip_nul(
        instances.select("seq", "note", "security_groups", "tags")
    )
    return _with_json_strings(cleaned.rows, "tags", tag_note="note")


def _read_json_documents(spark: SparkSession, data_dir: str) -> Table:
    return (
        Landed(spark, data_dir).spread_table(INSTANCES).select("seq", "tags", "details")
    )


def _with_json_strings(rows: DataFrame, document: str, **paths: str) -> DataFrame:
    """Add a string column for each given path in a JSON column, parsing the JSON once.

    Only documents that Spark's parser rejects fall back to being split into object members.
    """
    raw_json = F.col(document)
    variant = F.col("variant")
    parsed_df = rows.withColumn("variant", json_values.parse_variant(raw_json))
    parsed_df = parsed_df.withColumn(
        "members", F.when(variant.isNull(), json_values.parse_object(raw_json))
    )
    fallback_columns = project_columns(
        F.col("members"), [ColumnSpec(name, path=p) for name, p in paths.items()]
    )
    string_columns = [
        F.coalesce(
            json_values.get_variant_string(variant, parse_path(path)), fallback
        ).alias(name)
        for (name, path), fallback in zip(paths.items(), fallback_columns, strict=True)
    ]
    return parsed_df.select(*rows.columns, *string_columns)
