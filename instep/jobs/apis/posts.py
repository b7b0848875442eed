"""Ingestion jobs for a discussion board API that returns one post per id."""

from collections.abc import Collection, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from instep.functions.times import utc
from instep.jobs.datasets import POST_FETCHES, Landed, numbered, open_warehouse
from instep.model import ColumnSpec, TableSpec
from instep.operators.lineage import SyncRun
from instep.plans.destination import Destination
from instep.plans.steps import Step
from instep.plans.sync import sync
from instep.sinks.warehouse import Warehouse
from instep.sources.id_api import IdFetcher, IdRange, make_replay_fetcher, scan_ids
from instep.sources.incremental import IdCursorSource

SOURCE = "board"

POSTS = TableSpec(
    "posts",
    [
        ColumnSpec("post_id", "int64", cursor=True),
        ColumnSpec("post_type", path="type"),
        ColumnSpec("author", path="by"),
        ColumnSpec("posted_at", "unix_time", path="time"),
        ColumnSpec("title"),
        ColumnSpec("body_text", path="text"),
        ColumnSpec("url"),
        ColumnSpec("score", "int64"),
        ColumnSpec("parent_id", "int64", path="parent"),
        ColumnSpec("descendants", "int64"),
        ColumnSpec("kids", "list<int64>"),
        ColumnSpec("deleted", "bool"),
        ColumnSpec("dead", "bool"),
    ],
    key=["post_id"],
    incremental=True,
)

# (start time, run time) for each run. A run stops before the first post at or after its run time.
SYNC_WINDOWS = (
    (utc(2022, 1, 1), utc(2022, 4, 1)),
    (utc(2022, 10, 1), utc(2023, 1, 1)),
    (utc(2021, 1, 1), None),
)


def scan_id_range(
    spark: SparkSession,
    data_dir: str,
    fetch: IdFetcher | None = None,
    first_id: int | None = None,
    last_id: int | None = None,
    skip: Collection[int] = (),
) -> DataFrame:
    """Fetch every id in a range with bounded retries and return the outcome for each."""
    fetch = fetch or make_replay_fetcher(_read_fetch_attempts(Landed(spark, data_dir)))
    return scan_ids(fetch, IdRange(first_id, last_id, skip)).withColumnRenamed(
        "id", "post_id"
    )


def sync_posts_incremental(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_batches: int = 2,
) -> DataFrame:
    """Load all posts after the saved cursor into a typed table, committing the cursor per batch.

    Ids that failed permanently are recorded in `posts_failures`.
    """
    warehouse = open_warehouse(spark, output_dir)
    source = replace(build_posts_source(Landed(spark, data_dir), warehouse), first_id=1)
    source = replace(source, ids_per_sync=source.backlog() // num_batches + 1)
    while source.backlog():
        sync(spark, [source], [Destination(warehouse)])
    return warehouse.stored_rows(POSTS)


def sync_posts_from_start_time(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schedule: Sequence[tuple[datetime, datetime | None]] = SYNC_WINDOWS,
) -> DataFrame:
    """Load posts in several runs that share a cursor, each with its own start time.

    A start time after the cursor permanently skips the ids in between; one before the cursor has
    no effect. Returns each loaded post with the number of the run that loaded it.
    """
    warehouse = open_warehouse(spark, output_dir)
    base_source = build_posts_source(Landed(spark, data_dir), warehouse)

    cutoff_ids = base_source.first_ids_since(
        [run_time for _, run_time in schedule], IdRange()
    )
    for run_no, ((start_time, _), cutoff_id) in enumerate(
        zip(schedule, cutoff_ids), start=1
    ):
        last_id = base_source.last_id if cutoff_id is None else cutoff_id - 1
        source = replace(
            base_source, run=SyncRun(SOURCE), last_id=last_id, start_time=start_time
        )
        sync(
            spark,
            [source],
            [Destination(warehouse, steps=[Step(numbered, "run_no", run_no)])],
        )
    return warehouse.read(POSTS.name).select("post_id", "posted_at", "run_no")


def build_posts_source(landing: Landed, state: Warehouse) -> IdCursorSource:
    """Build the `posts` source covering the full range of recorded ids."""
    attempts_df = _read_fetch_attempts(landing)
    min_id, max_id = attempts_df.agg(F.min("id"), F.max("id")).first()
    first_id, last_id = (1, 0) if min_id is None else (min_id, max_id)
    fetch = make_replay_fetcher(attempts_df)
    return IdCursorSource(
        fetch, POSTS, state, SyncRun(SOURCE), last_id, first_id, time_column="posted_at"
    )


def _read_fetch_attempts(landing: Landed) -> DataFrame:
    return landing.rows(POST_FETCHES).withColumnRenamed("post_id", "id")
