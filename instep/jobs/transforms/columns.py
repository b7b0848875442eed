"""Column-level transforms."""

from pyspark.sql import DataFrame, SparkSession

from instep.functions.times import utc
from instep.jobs.datasets import INSTANCES, RESPONSES, Landed, select_result_columns
from instep.operators import casing, columns, conform, masking
from instep.operators.lineage import SyncRun, stamp
from instep.plans.steps import Step, apply_steps

RESHAPING_STEPS = (
    Step(stamp, SyncRun("forms", utc(2024, 6, 1, 12, 0, 0, 123456))),
    Step(columns.remove_columns, ["metadata", "answers", "hidden", "nope"]),
    Step(columns.add_column, "channel", "web"),
    Step(columns.rename_column, "landed_at", "opened_at"),
    Step(columns.rename_column, "gone", "found"),
    Step(columns.add_current_timestamp_column, "processed_at"),
)

FILTER_STEPS = (
    Step(columns.drop_rows, ["arn", "region"]),
    Step(columns.drop_rows, ["state_name", "note", "nope"], "terminated"),
    Step(columns.drop_rows, ["cpu_count"], "96"),
    Step(columns.drop_rows, ["is_spot"], "true"),
    Step(columns.drop_rows, ["launch_time"], "2016-05-08T09:30:00Z"),
    Step(columns.drop_rows, ["tags"], '{"env":"prod"}'),
)

BASIC_TYPE_PROFILE = conform.TypeProfile(
    unsigned=False, records=False, null_elements=False, binary=False, uuids=False
)


def reshape_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add sync metadata and a processing time to responses, and drop, add and rename columns."""
    responses = apply_steps(Landed(spark, data_dir).table(RESPONSES), RESHAPING_STEPS)
    return select_result_columns(responses.rows, *responses.spec.names)


def drop_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop instances where a column of any type is null or has a given string representation."""
    instances = apply_steps(Landed(spark, data_dir).table(INSTANCES), FILTER_STEPS)
    value_columns = ["state_name", "cpu_count", "is_spot", "launch_time", "tags"]
    return instances.rows.select("seq", "arn", "region", *value_columns)


def mask_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask string, binary and JSON columns with hashes that still support joins and counts."""
    instances = Landed(spark, data_dir).table(INSTANCES)
    sensitive_columns = ["owner_email", "user_data", "details"]
    masked = masking.obfuscate_columns(
        instances, [*sensitive_columns, "details.monitoring"]
    )
    return masked.rows.select("seq", "arn", *sensitive_columns)


def change_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uppercase or lowercase string columns and entire JSON columns, preserving value lengths."""
    instances = Landed(spark, data_dir).table(INSTANCES)
    instances = casing.uppercase(instances, ["note", "instance_type"])
    instances = casing.lowercase(instances, ["owner_email", "tags"])
    return instances.rows.select("seq", "note", "instance_type", "owner_email", "tags")


def conform_types(
    spark: SparkSession,
    data_dir: str,
    profile: conform.TypeProfile = BASIC_TYPE_PROFILE,
) -> DataFrame:
    """Cast instances for a sink without unsigned, struct, binary or UUID types or null elements."""
    instances = conform.conform_types(Landed(spark, data_dir).table(INSTANCES), profile)
    converted_columns = [
        "net_bytes",
        "placement",
        "user_data",
        "boot_id",
        "security_groups",
    ]
    return instances.rows.select("seq", *converted_columns)
