"""Jobs that sync the inventory message feed to multiple or specialized destinations."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from instep.frames import checkpoint, union_all
from instep.functions import json_values
from instep.functions.times import utc
from instep.jobs.datasets import (
    MESSAGES,
    RUNS,
    SECOND_LOAD_START,
    Landed,
    resolve_output_dir,
    select_result_columns,
)
from instep.model import ROW_ID, SEQ, SOURCE_NAME, SYNC_TIME, TableSpec
from instep.operators.columns import change_table_name
from instep.operators.masking import obfuscate_members
from instep.plans.destination import Destination, WriteMode
from instep.plans.steps import Step
from instep.plans.summary import SUMMARY_TABLE_NAME
from instep.plans.sync import sync
from instep.session import map_concurrently
from instep.sinks.documents import as_documents, as_search_entries
from instep.sinks.graph import as_vertices
from instep.sinks.layout import PARTITION
from instep.sinks.rolling import RollingHistoryStore
from instep.sinks.warehouse import Warehouse
from instep.sources.collection import COLLECTION_SPEC, FeedCollection
from instep.sources.feed import MessageFeed
from instep.sources.shards import Shard, ShardedSource

SHARING_STEPS = (
    Step(change_table_name, "inv_{{TABLE}}"),
    Step(obfuscate_members, "payload", ["arn"]),
)
SNAPSHOT_STEPS = (Step(change_table_name, "inv_{{TABLE}}", tables=["cloud_*"]),)
SNAPSHOT_LABEL_TEMPLATE = "{{YEAR}}{{MONTH}}{{DAY}}-{{SYNC_ID}}"


def sync_deletes_to_destinations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    second_load: datetime | None = SECOND_LOAD_START,
) -> DataFrame:
    """Sync the feed's inserts and deletes to two destinations, one of which renames and masks.

    `internal` stores the tables unchanged. `shared` prefixes table names, masks `arn` (including in
    quarantined rows) and deletes stale rows. Runs from `second_load` onward are synced separately,
    and their deletes also apply to rows stored by earlier runs. Returns all stored rows.
    """
    landing = Landed(spark, data_dir)
    root = resolve_output_dir(spark, output_dir)
    internal, shared = (
        Warehouse(spark, f"{root}/{name}") for name in ("internal", "shared")
    )
    destinations = [
        Destination(internal, WriteMode.OVERWRITE, name="internal"),
        Destination(shared, steps=SHARING_STEPS, name="shared"),
    ]
    synced_tables = set()
    for messages_df, runs_df in landing.feed_loads(second_load):
        synced_tables.update(
            sync(
                spark,
                [MessageFeed(messages_df, runs_df, with_deletes=True)],
                destinations,
            )
        )

    lineage_columns = [ROW_ID, SEQ, SOURCE_NAME, SYNC_TIME]

    def read_destination(destination: Destination) -> DataFrame:
        table_names = sorted(synced_tables.intersection(destination.store.names()))
        df = destination.store.read_all(table_names, [*lineage_columns, "payload"])
        return df.withColumn("destination", F.lit(destination.name))

    arn = json_values.read(json_values.members(F.col("payload"))["arn"])
    stored_df = union_all(map(read_destination, destinations)).withColumn("arn", arn)
    return select_result_columns(
        stored_df, "destination", "table_name", *lineage_columns, "arn"
    )


def sync_document_and_graph_stores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    second_load: datetime | None = SECOND_LOAD_START,
) -> DataFrame:
    """Sync a document store, a search index and a graph with each source's latest snapshot.

    Entries are upserted by their table's primary key and deleted once missing from a completed run
    of their source. Runs from `second_load` onward are merged into the results of earlier runs.
    """
    landing = Landed(spark, data_dir)
    root = resolve_output_dir(spark, output_dir)
    specs = landing.declared_tables()
    transforms = {
        "document": Step(as_documents),
        "search": Step(as_search_entries, specs),
        "graph": Step(as_vertices),
    }
    stores = {name: Warehouse(spark, f"{root}/{name}") for name in transforms}
    destinations = [
        Destination(stores[name], steps=[transforms[name]], name=name)
        for name in transforms
    ]
    for messages_df, runs_df in landing.feed_loads(second_load):
        sync(spark, [FeedCollection(messages_df, runs_df, specs)], destinations)

    stored_df = union_all(
        store.read(COLLECTION_SPEC.name).withColumn("store_name", F.lit(name))
        for name, store in stores.items()
    )
    return select_result_columns(
        stored_df, "store_name", "table_name", "seq", SOURCE_NAME, SYNC_TIME, "body"
    )


def sync_rolling_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grain: str | None = "day",
    time_to_live: timedelta = timedelta(hours=72),
    first_load: datetime = utc(2024, 3, 2),
    now: datetime = utc(2024, 3, 4, 12),
) -> DataFrame:
    """Append the feed to time partitions in two loads, dropping expired partitions after each.

    The first load appends messages received before `first_load` and applies the TTL as of that time;
    the second appends the rest and applies it as of `now`. Returns partition statistics per load.
    """
    landing = Landed(spark, data_dir)
    root = resolve_output_dir(spark, output_dir)
    history_store = RollingHistoryStore(spark, f"{root}/history", grain, time_to_live)
    destination = Destination(
        history_store, WriteMode.APPEND, log=Warehouse(spark, f"{root}/log")
    )

    def read_partition_rows(spec: TableSpec) -> DataFrame:
        partition_day = (
            F.substring(PARTITION, 1, 10).cast("date").alias("partition_day")
        )
        return history_store.read(spec).select(
            F.lit(spec.name).alias("table_name"), partition_day, SEQ
        )

    in_first_load = F.col("received_at") < first_load
    load_stats = []
    specs = {}
    aggregates = {
        "row_count": F.count("*"),
        "min_seq": F.min(SEQ),
        "max_seq": F.max(SEQ),
    }
    for load_no, (in_load, load_time) in enumerate(
        [(in_first_load, first_load), (~in_first_load, now)], start=1
    ):
        messages_df = landing.rows(MESSAGES).where(in_load)
        feed = MessageFeed(
            messages_df, landing.rows(RUNS), needs_row_id=False, needs_object=False
        )
        sync(spark, [feed], [destination])
        history_store.expire(load_time)

        specs |= {spec.name: spec for spec in feed.specs}
        stored_df = union_all(
            map_concurrently(spark, read_partition_rows, specs.values())
        )
        by_partition = stored_df.groupBy(
            F.lit(load_no).alias("load_no"), "table_name", "partition_day"
        )
        load_stats.append(
            checkpoint(
                by_partition.agg(*(aggregates[name].alias(name) for name in aggregates))
            )
        )
    return union_all(load_stats)


def sync_destination_summaries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    total_shards: int = 2,
) -> DataFrame:
    """Append each run, shard by shard, to two destinations that record their own sync summaries.

    `snapshots` renames the cloud tables and assigns each run a sync group ID. Messages for tables not
    listed in their run are ignored. Summaries are also written to a JSON Lines log per destination.
    """
    landing = Landed(spark, data_dir)
    root = resolve_output_dir(spark, output_dir)
    runs_df = landing.rows(RUNS)
    run_tables_df = runs_df.selectExpr("run_id", "explode(table_names) AS table_name")
    messages_df = landing.rows(MESSAGES).join(
        run_tables_df, run_tables_df.columns, "left_semi"
    )
    feed = MessageFeed(messages_df, runs_df, needs_row_id=False, needs_object=False)

    def build_append_destination(name: str, **options: object) -> Destination:
        store = Warehouse(spark, f"{root}/{name}")
        summary_path = f"{root}/{name}/summary_log"
        return Destination(
            store,
            WriteMode.APPEND,
            summary=True,
            name=name,
            summary_lines=summary_path,
            **options,
        )

    snapshots = build_append_destination(
        "snapshots", steps=SNAPSHOT_STEPS, group_template=SNAPSHOT_LABEL_TEMPLATE
    )
    destinations = [build_append_destination("plain"), snapshots]
    shards = (
        Shard(shard_num, total_shards) for shard_num in range(1, total_shards + 1)
    )
    sync(spark, [ShardedSource(feed, shard) for shard in shards], destinations)

    return union_all(
        destination.store.read(SUMMARY_TABLE_NAME) for destination in destinations
    ).selectExpr(
        "run_id",
        "shard_num",
        "destination_name",
        "shard_total",
        "sync_id",
        rf"regexp_replace({SOURCE_NAME}, r'_\d+_\d+\z', '') AS source_name",
        f"{SOURCE_NAME} AS shard_source",
        f"{SYNC_TIME} AS sync_time",
        "sync_group_id",
        "table_names AS source_tables",
        "resources",
        "errors",
    )
