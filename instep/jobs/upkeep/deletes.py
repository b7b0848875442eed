"""Jobs that delete stale rows, expired rows and rows matching a predicate."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from instep.frames import checkpoint, with_columns_evaluated_once, stage, union_all
from instep.functions import json_values
from instep.functions.times import utc
from instep.jobs.datasets import (
    MESSAGES,
    SECOND_LOAD_START,
    Landed,
    open_warehouse,
    select_result_columns,
)
from instep.model import SOURCE_NAME, SYNC_TIME, Table
from instep.operators import retention
from instep.operators.deletes import (
    PredicateGroup,
    all_of,
    any_of,
    delete_records,
    compute_cascade_depths,
    matches,
)
from instep.session import map_concurrently
from instep.sources.feed import RECORD_KEY, get_latest_records, inserts

TIME_TO_LIVE = timedelta(hours=72)
EXPIRY_TIME = utc(2024, 3, 4)

CLOSED_REGIONS_FILTER = any_of(("region", "west-2"), ("region", "east-1"))
RETIRED_INSTANCE_FILTERS = (
    CLOSED_REGIONS_FILTER,
    all_of(("state_name", "stopped"), ("is_spot", False)),
)
CASCADE_DELETE_REQUESTS = {
    "cloud_volumes": [CLOSED_REGIONS_FILTER],
    "cloud_users": [all_of(("account_id", "004200770019"))],
}


def delete_stale_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source_name: str = "prod",
    sync_time: datetime = SECOND_LOAD_START,
) -> DataFrame:
    """Write the instances, excluding rows from `source_name` synced before `sync_time`."""
    warehouse = open_warehouse(spark, output_dir)
    history = _read_history(spark, data_dir)
    retained_df = retention.delete_stale(history.rows, source_name, sync_time)
    warehouse.replace(history.with_rows(retained_df))
    return select_result_columns(
        warehouse.read(history.name), "seq", SOURCE_NAME, SYNC_TIME, "arn"
    )


def expire_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    time_to_live: timedelta = TIME_TO_LIVE,
    now: datetime = EXPIRY_TIME,
) -> DataFrame:
    """Write the instances synced less than `time_to_live` ago and return their expiry times."""
    warehouse = open_warehouse(spark, output_dir)
    history = _read_history(spark, data_dir)
    warehouse.replace(
        history.with_rows(retention.expire(history.rows, time_to_live, now))
    )
    retained_df = warehouse.read(history.name).withColumn(
        "expires_at", retention.expires_at(time_to_live)
    )
    return select_result_columns(retained_df, "seq", "arn", SYNC_TIME, "expires_at")


def delete_matching_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    predicate_groups: Sequence[PredicateGroup] = RETIRED_INSTANCE_FILTERS,
) -> DataFrame:
    """Write the instances, excluding rows that match a predicate on their typed columns."""
    warehouse = open_warehouse(spark, output_dir)
    history = _read_history(spark, data_dir)
    warehouse.replace(delete_records(history, predicate_groups))
    return warehouse.read(history.name).select(
        "seq", "arn", "region", "state_name", "is_spot"
    )


def cascade_delete(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    requests: Mapping[str, Sequence[PredicateGroup]] = CASCADE_DELETE_REQUESTS,
) -> DataFrame:
    """Delete inventory rows by predicate, cascading to their descendants in all child tables.

    Writes the remaining rows to `records`, partitioned by table name, and per-table delete counts
    to `deletions`. Returns every row, with the cascade `depth` at which it was deleted, if any.
    """
    landing_zone = Landed(spark, data_dir)
    warehouse = open_warehouse(spark, output_dir)
    records_df = stage(get_latest_records(inserts(landing_zone.rows(MESSAGES))))

    def get_field(name: str) -> Column:
        return json_values.read(F.col("record")[name])

    parsed_df = with_columns_evaluated_once(
        records_df, record=json_values.members(F.col("payload"))
    )
    matched_df = union_all(
        parsed_df.where(
            (F.col("table_name") == name) & matches(predicate_groups, get_field)
        )
        for name, predicate_groups in requests.items()
    )
    depths_df = checkpoint(
        compute_cascade_depths(records_df, matched_df, landing_zone.declared_tables())
    )
    flagged_df = records_df.join(depths_df, RECORD_KEY, "left").withColumn(
        "deleted", F.isnotnull("depth")
    )

    retained_df = flagged_df.where("NOT deleted").select(records_df.columns)
    delete_counts_df = flagged_df.groupBy("table_name").agg(
        F.count_if("deleted").alias("deleted_rows")
    )
    output_tables = [
        Table.of("records", retained_df, key=RECORD_KEY, partition_by=["table_name"]),
        Table.of("deletions", delete_counts_df, key=["table_name"]),
    ]
    map_concurrently(spark, warehouse.replace, output_tables)
    return flagged_df.select(*RECORD_KEY, "seq", "deleted", "depth")


def _read_history(spark: SparkSession, data_dir: str) -> Table:
    """Read the extracts as an append-only history table with no primary key."""
    return Landed(spark, data_dir).stamped_instances().declare(key=[], version=[])
