"""Sync jobs for a single table: the instances extracted by each inventory run."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from instep.frames import union_all
from instep.functions.times import utc
from instep.jobs.datasets import (
    RUNS,
    Landed,
    open_warehouse,
    resolve_output_dir,
    select_result_columns,
)
from instep.model import SOURCE_NAME, SYNC_GROUP, SYNC_TIME, ColumnSpec, Table
from instep.operators.columns import (
    add_column,
    add_primary_keys,
    drop_rows,
    remove_columns,
    rename_column,
)
from instep.operators.masking import obfuscate_columns
from instep.plans.destination import Destination, WriteMode
from instep.plans.steps import Step
from instep.plans.sync import sync
from instep.sinks.warehouse import Warehouse
from instep.sources.feed import completed_runs
from instep.sources.shards import Shard, ShardedSource
from instep.sources.source import TableSource

CLEANING_STEPS = (
    Step(obfuscate_columns, ["owner_email"]),
    Step(remove_columns, ["user_data", "details"]),
    Step(add_column, "origin", "inventory"),
    Step(add_primary_keys, [SOURCE_NAME]),
    Step(rename_column, "instance_type", "machine_type"),
    Step(drop_rows, ["state_name"], "terminated"),
)

# Job start times: just after a failed run, after its retry, and after all runs.
RUN_START_TIMES = {
    "stopped": utc(2024, 2, 28, 3),
    "retried": utc(2024, 2, 28, 6),
    "final": None,
}

_IDENTITY_COLUMNS = ("arn", SOURCE_NAME, SYNC_TIME)


def sync_instances_transformed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    steps: Sequence[Step] = CLEANING_STEPS,
) -> DataFrame:
    """Sync instances through ordered mask, reshape and filter steps, then delete stale rows.

    Rows missing a key or sync metadata are quarantined. The steps apply to them too, so no
    plaintext email address is stored anywhere.
    """
    landing_zone = Landed(spark, data_dir)
    warehouse = open_warehouse(spark, output_dir)
    source = TableSource(
        [_read_extracts(landing_zone)], completed_runs(landing_zone.rows(RUNS))
    )
    sync(spark, [source], [Destination(warehouse, steps=steps)])

    value_columns = [
        "account_id",
        "machine_type",
        "state_name",
        "owner_email",
        "origin",
    ]
    return select_result_columns(
        warehouse.read("instances"),
        "arn",
        SOURCE_NAME,
        "seq",
        SYNC_TIME,
        *value_columns,
    )


def sync_fan_out(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read all sources once and write to three destinations, each with its own mode and steps.

    `archive` keeps every row without the owner email, `latest` keeps the last known state of every
    instance, and `live` keeps only the instances that still exist, with owner emails masked.
    """
    landing_zone = Landed(spark, data_dir)
    output_root = resolve_output_dir(spark, output_dir)
    destination_configs = {
        "archive": (WriteMode.APPEND, [Step(remove_columns, ["owner_email"])]),
        "latest": (WriteMode.OVERWRITE, []),
        "live": (
            WriteMode.OVERWRITE_DELETE_STALE,
            [Step(obfuscate_columns, ["owner_email"])],
        ),
    }
    warehouses = {
        name: Warehouse(spark, f"{output_root}/{name}") for name in destination_configs
    }
    source = _build_keyed_source(_read_extracts(landing_zone), landing_zone.rows(RUNS))
    destinations = [
        Destination(
            warehouses[name], mode, steps, newest_only=mode is not WriteMode.APPEND
        )
        for name, (mode, steps) in destination_configs.items()
    ]
    sync(spark, [source], destinations)

    stored_df = union_all(
        warehouse.read("instances").withColumn("destination", F.lit(name))
        for name, warehouse in warehouses.items()
    )
    return select_result_columns(
        stored_df, "destination", "seq", *_IDENTITY_COLUMNS, "state_name", "owner_email"
    )


def sync_sharded(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    shard_number: int | None = None,
    total_shards: int = 4,
) -> DataFrame:
    """Sync every run sharded by account, with all shards writing to the same table.

    Runs shard `shard_number`, or all shards sequentially if it is None. Shard n starts n seconds
    after its run and writes its own source name, so it deletes only its own stale rows.
    """
    shard_numbers = (
        range(1, total_shards + 1) if shard_number is None else [shard_number]
    )
    shards = [Shard(number, total_shards) for number in shard_numbers]
    landing_zone = Landed(spark, data_dir)
    warehouse = open_warehouse(spark, output_dir)

    # Order versions by the run's start time, not the shard's.
    run_metadata_columns = [
        (ColumnSpec("source_name"), F.col(SOURCE_NAME)),
        (ColumnSpec("sync_time", "timestamp"), F.col(SYNC_TIME)),
    ]
    extracts = (
        _read_extracts(landing_zone)
        .with_columns(run_metadata_columns)
        .declare(version=["sync_time", "seq"])
    )
    unsharded_source = _build_keyed_source(extracts, landing_zone.rows(RUNS))
    for shard in shards:
        source = ShardedSource(unsharded_source, shard, timedelta(seconds=shard.number))
        sync(spark, [source], [Destination(warehouse)])

    shard_metadata_exprs = [
        f"{SOURCE_NAME} AS shard_source",
        f"{SYNC_TIME} AS shard_time",
    ]
    stored_df = warehouse.read("instances")
    return stored_df.selectExpr(
        "arn", "seq", "account_id", "source_name", "sync_time", *shard_metadata_exprs
    )


def sync_snapshot_groups(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    template: str = "daily-{{YEAR}}-{{MONTH}}-{{DAY}}",
) -> DataFrame:
    """Keep one snapshot of the instances per day. Later runs on the same day upsert into it."""
    warehouse = open_warehouse(spark, output_dir)
    source = TableSource([_read_extracts(Landed(spark, data_dir))])
    sync(
        spark,
        [source],
        [Destination(warehouse, WriteMode.OVERWRITE, group_template=template)],
    )

    value_columns = ["seq", SOURCE_NAME, SYNC_TIME, "instance_type", "state_name"]
    return select_result_columns(
        warehouse.read("instances"), SYNC_GROUP, "arn", *value_columns
    )


def sync_restart_after_failure(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start_times: Mapping[str, datetime | None] = RUN_START_TIMES,
) -> DataFrame:
    """Sync one table incrementally, processing the runs since the previous start each time.

    A run that failed partway writes its rows but deletes none; the next completed run removes the
    stale rows. Returns a snapshot of the table after each sync, labelled by `stage`.
    """
    landing_zone = Landed(spark, data_dir)
    warehouse = open_warehouse(spark, output_dir)
    pending_extracts = _read_extracts(landing_zone)
    runs_df = landing_zone.rows(RUNS)

    snapshots = []
    for stage, start_time in start_times.items():
        is_available = F.col(SYNC_TIME) < start_time if start_time else F.lit(True)
        known_runs_df = (
            runs_df.where(F.col("sync_time") < start_time) if start_time else runs_df
        )
        source = _build_keyed_source(
            pending_extracts.where(is_available), known_runs_df
        )
        sync(spark, [source], [Destination(warehouse)])
        snapshots.append(warehouse.read("instances").withColumn("stage", F.lit(stage)))
        pending_extracts = pending_extracts.where(~is_available)
    return select_result_columns(
        union_all(snapshots),
        "stage",
        "arn",
        "seq",
        SOURCE_NAME,
        SYNC_TIME,
        "state_name",
    )


def _read_extracts(landing_zone: Landed) -> Table:
    """Read the extracts, versioned by sync time so late-arriving rows never replace newer ones."""
    return landing_zone.stamped_instances().declare(version=[SYNC_TIME, "seq"])


def _build_keyed_source(extracts: Table, runs_df: DataFrame) -> TableSource:
    valid_extracts = extracts.with_rows(extracts.rows.dropna(subset=_IDENTITY_COLUMNS))
    return TableSource(
        [valid_extracts],
        completed_runs(runs_df),
        _IDENTITY_COLUMNS,
        client_column="account_id",
    )
