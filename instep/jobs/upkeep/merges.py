"""Jobs that upsert rows by key and generate row IDs to use as merge keys."""

from pyspark.sql import DataFrame, SparkSession

from instep.jobs.datasets import (
    INSTANCES,
    RESPONSES,
    Landed,
    open_warehouse,
    select_result_columns,
    split_loads,
)
from instep.model import ROW_ID
from instep.operators.lineage import use_row_id_as_key, with_content_id, with_random_id
from instep.operators.merge import classify_merge_actions
from instep.operators.quarantine import missing, split_rejects


def upsert_instances(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an initial load of instances, then upsert a second load (last write wins).

    Rows without a key are quarantined. Returns each stored instance with the second load's merge
    action: `inserted`, `updated` or `kept` (unchanged).
    """
    warehouse = open_warehouse(spark, output_dir)
    instances = Landed(spark, data_dir).table(INSTANCES).declare(version=[])
    valid, rejected = split_rejects(instances, missing(instances.spec.key))
    first_load, second_load = split_loads(valid)

    warehouse.upsert(rejected)
    warehouse.upsert(first_load, order_by=["seq"])
    actions_df = classify_merge_actions(
        warehouse.read(instances.name), second_load.rows, instances.spec.key
    )
    warehouse.upsert(second_load, order_by=["seq"])

    value_columns = ["account_id", "instance_type", "state_name", "owner_email", "tags"]
    stored_df = warehouse.read(instances.name).join(actions_df, "arn")
    return stored_df.select(
        "arn", "action", "seq", "source_name", "sync_time", *value_columns
    )


def upsert_by_row_id(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert instances on a surrogate key hashed from nullable account, region and instance ID."""
    warehouse = open_warehouse(spark, output_dir)
    natural_key = ["account_id", "region", "instance_id"]
    instances = Landed(spark, data_dir).table(INSTANCES).declare(key=natural_key)
    warehouse.upsert(use_row_id_as_key(with_content_id(instances)))

    value_columns = ["seq", "arn", "source_name", "state_name"]
    return select_result_columns(
        warehouse.read(instances.name), *natural_key, ROW_ID, *value_columns
    )


def assign_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign keyless rows a unique `random_id` and a `content_id` that duplicates share."""
    responses = Landed(spark, data_dir).table(RESPONSES).declare(key=[])
    output_columns = ["form_id", "response_id", "visible_at"]
    hashed = with_content_id(responses, "content_id").select(
        *output_columns, "content_id"
    )
    return with_random_id(hashed, "random_id").rows.select(
        *output_columns, "random_id", "content_id"
    )
