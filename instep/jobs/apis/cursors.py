"""Run incremental sources in a regular sync, with cursors in a separate state store."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from instep.frames import union_all
from instep.jobs.apis.lists import build_responses_source
from instep.jobs.apis.posts import POSTS, build_posts_source
from instep.jobs.datasets import SECOND_LOAD_START, Landed, numbered, resolve_output_dir
from instep.model import ColumnSpec
from instep.operators.lineage import SyncRun
from instep.plans.destination import Destination, WriteMode
from instep.plans.steps import Step
from instep.plans.sync import sync
from instep.sinks.files import FileLake
from instep.sinks.warehouse import Warehouse
from instep.sources.id_api import ROOT_PATH

RAW_POSTS = POSTS.with_only(
    [POSTS["post_id"], ColumnSpec("body", "json", path=ROOT_PATH)]
)

_REPORT_EXPRESSIONS = {
    "posts": [
        "'' AS form_id",
        "string(post_id) AS record_id",
        "run_no",
        "body AS content",
    ],
    "responses": [
        "form_id",
        "response_id AS record_id",
        "run_no",
        "answers AS content",
    ],
}


def sync_incremental_sources(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sync posts by id cursor and responses by time cursor to a file lake and a warehouse.

    The first of two runs reads half of the ids and the early responses. Each run fetches once for
    both destinations: `archive` appends every fetched record, and `current` upserts by key. Cursors
    are stored in `state`. Returns every stored row with its run number.
    """
    landing = Landed(spark, data_dir)
    root = resolve_output_dir(spark, output_dir)
    state, current, log = (
        Warehouse(spark, f"{root}/{n}") for n in ("state", "current", "log")
    )
    archive = FileLake(spark, f"{root}/archive")
    base_source = replace(
        build_posts_source(landing, state), spec=RAW_POSTS, first_id=1
    )

    runs = [(base_source.last_id // 2, SECOND_LOAD_START), (base_source.last_id, None)]
    for run_no, (last_id, run_time) in enumerate(runs, start=1):
        posts_source = replace(
            base_source, run=SyncRun(base_source.run.source_name), last_id=last_id
        )
        options = {"steps": [Step(numbered, "run_no", run_no)], "summary": True}
        destinations = [
            Destination(archive, WriteMode.APPEND, log=log, name="archive", **options),
            Destination(current, WriteMode.OVERWRITE, name="current", **options),
        ]
        sync(
            spark,
            [posts_source, build_responses_source(landing, state, run_time)],
            destinations,
        )

    def build_report(destination: str, table_name: str) -> DataFrame:
        table = current.table(table_name)
        table = archive.read(table.spec) if destination == "archive" else table
        labels = F.lit(destination).alias("destination"), F.lit(table_name).alias(
            "table_name"
        )
        return table.rows.select(*labels, *map(F.expr, _REPORT_EXPRESSIONS[table_name]))

    return union_all(
        build_report(destination.name, n)
        for destination in destinations
        for n in _REPORT_EXPRESSIONS
    )
