"""File export jobs. Each job reads its output back to build its result."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from instep.formats import Csv, JsonLines
from instep.frames import union_all
from instep.jobs.datasets import (
    INSTANCES,
    MESSAGES,
    RUNS,
    Landed,
    resolve_output_dir,
    split_loads,
)
from instep.jobs.upkeep.deletes import EXPIRY_TIME, TIME_TO_LIVE
from instep.model import SEQ, TableSpec
from instep.operators.conform import conform_types
from instep.plans.destination import Destination, WriteMode
from instep.plans.sync import sync
from instep.session import map_concurrently
from instep.sinks.files import DEFAULT_MAX_ROWS_PER_FILE, FileLake, write_files
from instep.sinks.layout import (
    PARTITION,
    ClusteredStore,
    PartitionRule,
    SortRule,
    append_time_partitioned,
    is_partition_expired,
    read_partitions,
)
from instep.sinks.store import AppendOnlyStore
from instep.sinks.warehouse import Warehouse
from instep.sources.feed import MessageFeed
from instep.sources.files import FOLDER, read_files

DAILY_PATH_TEMPLATE = "{{TABLE}}/year={{YEAR}}/month={{MONTH}}/day={{DAY}}"

PARTITION_RULES = (
    PartitionRule(
        "month", skip_tables=["cloud_volume*", "dns_*"], skip_incremental=True
    ),
    PartitionRule("day", tables=["cloud_volume*"]),
)


def export_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    delimiter: str = ",",
    header: bool = True,
) -> DataFrame:
    """Write instances as gzipped CSV and read them back. Binary columns are base64-encoded."""
    csv = Csv(delimiter, header, gzip=True)
    output_path = resolve_output_dir(spark, output_dir)
    id_columns = ["seq", "source_name", "sync_time", "account_id", "arn"]
    value_columns = [
        "cpu_count",
        "hourly_cost",
        "is_spot",
        "owner_email",
        "user_data",
        "note",
        "tags",
    ]
    instances = (
        Landed(spark, data_dir)
        .spread_table(INSTANCES)
        .select(*id_columns, *value_columns)
    )
    instances = conform_types(instances, csv.profile)
    write_files(instances, output_path, csv)
    return read_files(spark, output_path, instances.spec, csv).rows


def export_json_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write instances, with nested and binary columns, as gzipped JSON Lines and read them back."""
    json_lines = JsonLines(gzip=True)
    output_path = resolve_output_dir(spark, output_dir)
    scalar_columns = [
        "seq",
        "sync_time",
        "arn",
        "net_bytes",
        "is_spot",
        "user_data",
        "note",
    ]
    instances = Landed(spark, data_dir).spread_table(INSTANCES)
    instances = instances.select(
        *scalar_columns, "security_groups", "placement", "details"
    )
    write_files(instances, output_path, json_lines)
    return read_files(spark, output_path, instances.spec, json_lines).rows


def export_parquet_lake(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    layout: str | None = None,
    max_file_rows: int | None = DEFAULT_MAX_ROWS_PER_FILE,
) -> DataFrame:
    """Write every table in the feed as typed Parquet files in date-partitioned directories.

    Empty tables get a schema-only file so that readers can still register them.
    If `max_file_rows` is None, each table is a single file. Returns per-directory statistics.
    """
    root = resolve_output_dir(spark, output_dir)
    layout = layout or (DAILY_PATH_TEMPLATE if max_file_rows else "{{TABLE}}")
    lake = FileLake(
        spark, f"{root}/lake", layout, max_rows=max_file_rows, write_empty=True
    )
    specs = _append_feed(Landed(spark, data_dir), lake, root)

    def read_rows_and_files(spec: TableSpec) -> DataFrame:
        rows_df = lake.read(spec).rows.select(FOLDER, SEQ)
        files_df = lake.list_files(spec.name).withColumn("is_file", F.lit(True))
        return union_all([rows_df, files_df]).withColumn("table_name", F.lit(spec.name))

    return (
        union_all(map_concurrently(spark, read_rows_and_files, specs))
        .groupBy(F.col(FOLDER).alias("folder"), "table_name")
        .agg(*_seq_range_aggregates(SEQ), F.count("is_file").alias("files"))
    )


def write_clustered(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    partition_rules: Sequence[PartitionRule] = PARTITION_RULES,
    sort_rules: Sequence[SortRule] = (),
) -> DataFrame:
    """Write the feed's tables using partition and sort rules. Returns per-partition statistics."""
    root = resolve_output_dir(spark, output_dir)
    store = ClusteredStore(spark, f"{root}/clustered", partition_rules, sort_rules)
    specs = _append_feed(Landed(spark, data_dir), store, root)

    def read_partition_rows(spec: TableSpec) -> DataFrame:
        sort_columns = ",".join(name.lstrip("_") for name in store.sort_key(spec))
        return store.read(spec).select(
            F.lit(spec.name), PARTITION, F.lit(sort_columns), SEQ
        )

    group_columns = ["table_name", "partition_key", "sort_columns"]
    stored_df = union_all(
        df.toDF(*group_columns, SEQ)
        for df in map_concurrently(spark, read_partition_rows, specs)
    )
    return stored_df.groupBy(group_columns).agg(*_seq_range_aggregates(SEQ))


def write_time_partitioned(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grain: str = "day",
) -> DataFrame:
    """Append two loads of instances, partitioned by sync time. Returns per-partition statistics."""
    output_path = resolve_output_dir(spark, output_dir)
    instances = Landed(spark, data_dir).stamped_instances(spread_out=True)
    for load in split_loads(instances):
        append_time_partitioned(load, output_path, grain)

    row_count, *seq_range = _seq_range_aggregates("seq")
    return (
        read_partitions(spark, output_path, instances.spec)
        .groupBy(F.col(PARTITION).alias("partition_name"))
        .agg(row_count, F.count_distinct("arn").alias("instances"), *seq_range)
    )


def expire_partitions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    time_to_live: timedelta = TIME_TO_LIVE,
    now: datetime = EXPIRY_TIME,
) -> DataFrame:
    """Write instances to daily partitions and flag those entirely past their TTL as `expired`.

    An expired partition can be dropped without reading or rewriting any other partition.
    """
    output_path = resolve_output_dir(spark, output_dir)
    instances = Landed(spark, data_dir).stamped_instances(spread_out=True)
    append_time_partitioned(instances, output_path, "day")

    is_expired = is_partition_expired(instances.name, "day", time_to_live, now)
    return (
        read_partitions(spark, output_path, instances.spec)
        .groupBy(F.col(PARTITION).alias("partition_name"), is_expired.alias("expired"))
        .agg(F.count("*").alias("row_count"))
    )


def _append_feed(landing: Landed, store: AppendOnlyStore, root: str) -> list[TableSpec]:
    """Append valid inserts to a store and quarantine invalid ones in `<root>/log`."""
    messages_df = landing.rows(MESSAGES)
    runs_df = landing.rows(RUNS)
    feed = MessageFeed(
        messages_df, runs_df, landing.declared_tables(), needs_row_id=False
    )
    log_warehouse = Warehouse(landing.spark, f"{root}/log")
    sync(
        landing.spark, [feed], [Destination(store, WriteMode.APPEND, log=log_warehouse)]
    )
    return feed.specs


def _seq_range_aggregates(seq_column: str) -> list[Column]:
    row_count = F.count(seq_column).alias("row_count")
    return [
        row_count,
        F.min(seq_column).alias("min_seq"),
        F.max(seq_column).alias("max_seq"),
    ]
