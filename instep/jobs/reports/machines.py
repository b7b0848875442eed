"""Reports on cloud instances and their changes between sync runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from instep.jobs.datasets import INSTANCES, RUNS, Landed, select_result_columns
from instep.model import SYNC_TIME
from instep.operators import history, search
from instep.operators.merge import get_latest_rows
from instep.sources.feed import completed_runs


def oldest_instances(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the instances with the earliest launch times."""
    output_columns = ["arn", "account_id", "instance_id", "region", "launch_time"]
    instances = Landed(spark, data_dir).table(INSTANCES).where("arn IS NOT NULL")
    latest_df = get_latest_rows(instances.select(*output_columns, "seq")).rows.drop(
        "seq"
    )
    return search.top(latest_df, [F.asc_nulls_last("launch_time"), "arn"], count)


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the instances added, removed or changed between a source's completed runs."""
    landing = Landed(spark, data_dir)
    changes_df = history.snapshot_changes(
        landing.stamped_instances().rows.where("arn IS NOT NULL"),
        completed_runs(landing.rows(RUNS)),
        key=["arn"],
        compared=["instance_type", "state_name", "owner_email", "tags"],
        order_by="seq",
    )
    return select_result_columns(changes_df, *changes_df.columns)


def instance_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse each instance's snapshots into periods of unchanged type and state."""
    snapshots_df = (
        Landed(spark, data_dir)
        .stamped_instances()
        .rows.dropna(subset=["arn", SYNC_TIME])
    )
    return history.build_state_periods(
        snapshots_df, ["arn"], ["instance_type", "state_name"], "seq"
    )
