"""Ingestion jobs for paginated list APIs: a payment service, a code host and a form service."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from instep.frames import ensure_min_partitions, union_all
from instep.functions.times import utc
from instep.jobs.apis import endpoints
from instep.jobs.datasets import (
    LATER_PAGES,
    PAGES,
    RESPONSES,
    Landed,
    numbered,
    open_warehouse,
    select_result_columns,
)
from instep.model import PARENT_ID, ROW_ID
from instep.operators.children import join_children_to_parents
from instep.operators.lineage import SyncRun, stamp, with_content_id
from instep.operators.merge import get_latest_rows
from instep.plans.destination import Destination, WriteMode
from instep.plans.steps import Step
from instep.plans.sync import sync
from instep.sinks.warehouse import Warehouse
from instep.sources.incremental import TimeCursorSource, make_incremental_replay_fetcher
from instep.sources.list_api import Endpoint, ListApiSource, make_replay_page_fetcher
from instep.sources.pages import summarize_list_outcomes, parse_pages, traverse_pages

# Run times for the incremental responses sync; the last run has no cutoff.
RESPONSE_SYNC_TIMES = (utc(2024, 2, 1), utc(2024, 3, 1), None)

# The two recordings of API pages, each with the sync time of the run that replays it.
RECORDED_PAGE_RUNS = ((PAGES, utc(2024, 3, 1)), (LATER_PAGES, utc(2024, 3, 2)))


def scan_page_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traverse every token-paginated list and report its progress and stop reason."""
    pages_df = Landed(spark, data_dir).rows(PAGES)
    token_pages_df = pages_df.where(F.col("endpoint") != endpoints.FORMS.spec.name)
    paging = {
        e.spec.name: e.paging for e in (endpoints.WORKSPACES, endpoints.REPOSITORIES)
    }
    return summarize_list_outcomes(traverse_pages(parse_pages(token_pages_df, paging)))


def sync_payments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Follow each merchant's page tokens and upsert the payments into a typed table."""
    warehouse = open_warehouse(spark, output_dir)
    _sync_endpoints(
        Landed(spark, data_dir), warehouse, SyncRun("payments"), [endpoints.PAYMENTS]
    )
    return warehouse.read("payments").select(endpoints.PAYMENTS.scoped_spec.names)


def sync_merchant_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each merchant's refunds, disputes, payouts and bookings, one table per endpoint.

    A failed list is recorded in `list_errors` by table and client, and does not block the others.
    """
    warehouse = open_warehouse(spark, output_dir)
    landing = Landed(spark, data_dir)
    run = SyncRun("merchants")
    table_names = _sync_endpoints(
        landing, warehouse, run, endpoints.MERCHANT_ENDPOINTS, clients_of="locations"
    )

    output_cols = ["client_id", "record_id", "location_id", "created_at", "amount"]
    return warehouse.read_all(table_names, output_cols).select(
        "table_name", *output_cols
    )


def sync_location_invoices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each merchant's locations, then each location's invoices as a child table."""
    warehouse = open_warehouse(spark, output_dir)
    list_endpoints = [endpoints.LOCATIONS, endpoints.INVOICES]
    _sync_endpoints(
        Landed(spark, data_dir), warehouse, SyncRun("invoices"), list_endpoints
    )

    locations_df = warehouse.read("locations").selectExpr(
        f"{ROW_ID} {PARENT_ID}", "name location_name"
    )
    invoices_df = warehouse.read("invoices").join(locations_df, PARENT_ID)
    value_cols = ["location_name", "invoice_number", "status", "version", PARENT_ID]
    return select_result_columns(
        invoices_df, "merchant_id", "location_id", "invoice_id", *value_cols
    )


def sync_workspace_repositories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Follow next-page links to load each login's workspaces and their child repositories."""
    warehouse = open_warehouse(spark, output_dir)
    list_endpoints = [endpoints.WORKSPACES, endpoints.REPOSITORIES]
    _sync_endpoints(Landed(spark, data_dir), warehouse, SyncRun("code"), list_endpoints)

    key_cols = ["login", "workspace_uuid", "repository_uuid"]
    value_cols = [
        "workspace_name",
        "full_name",
        "language",
        "is_private",
        "size_bytes",
        "created_on",
    ]
    return warehouse.read("repositories").select(*key_cols, *value_cols)


def sync_forms(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load forms by page number and responses as a child table, then count responses per form."""
    warehouse = open_warehouse(spark, output_dir)
    landing = Landed(spark, data_dir)
    run = SyncRun("forms")
    _sync_endpoints(landing, warehouse, run, [endpoints.FORMS])
    forms = warehouse.table("forms")
    responses = join_children_to_parents(
        forms, get_latest_rows(landing.table(RESPONSES)), on="form_id"
    )
    warehouse.upsert(stamp(with_content_id(responses), run))

    response_stats_df = (
        warehouse.read(responses.name)
        .groupBy(F.col(PARENT_ID).alias(ROW_ID))
        .agg(
            F.count("*").alias("responses"),
            F.max("submitted_at").alias("last_submitted_at"),
        )
    )
    joined_df = forms.rows.join(response_stats_df, ROW_ID, "left").fillna(
        {"responses": 0}
    )
    return joined_df.select(
        *forms.spec.key, "title", "created_at", "responses", "last_submitted_at"
    )


def sync_forms_delete_stale(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sync forms twice, deleting stale rows only for accounts whose list was read completely.

    Each run requests every account seen so far. An account whose list fails or is missing keeps its
    forms and is recorded in `list_errors`. Returns each form with the run number that last saw it.
    """
    landing = Landed(spark, data_dir)
    warehouse = open_warehouse(spark, output_dir)
    account_dfs = []
    for run_no, (recording, sync_time) in enumerate(RECORDED_PAGE_RUNS, start=1):
        pages_df = landing.rows(recording)
        account_dfs.append(pages_df.where("endpoint = 'forms'").select("scope_id"))
        run = SyncRun("forms", sync_time)
        source = ListApiSource(
            make_replay_page_fetcher(pages_df),
            [endpoints.FORMS],
            union_all(account_dfs),
            run,
        )
        sync(
            spark,
            [source],
            [Destination(warehouse, steps=[Step(numbered, "run_no", run_no)])],
        )
    return warehouse.read("forms").select(
        "account_id", "form_id", "title", "created_at", "run_no"
    )


def sync_responses_incremental(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_times: Sequence[datetime | None] = RESPONSE_SYNC_TIMES,
) -> DataFrame:
    """Incrementally load the responses submitted since each form's cursor, once per run time.

    Returns each stored response with the number of the run that last wrote it.
    """
    warehouse = open_warehouse(spark, output_dir)
    for run_no, run_time in enumerate(run_times, start=1):
        source = build_responses_source(Landed(spark, data_dir), warehouse, run_time)
        sync(
            spark,
            [source],
            [Destination(warehouse, steps=[Step(numbered, "run_no", run_no)])],
        )

    value_cols = ["submitted_at", "visible_at", "answers", "run_no"]
    return warehouse.read("responses").select(*RESPONSES.key, *value_cols)


def build_responses_source(
    landing: Landed, state: Warehouse, as_of: datetime | None
) -> TimeCursorSource:
    """Build the `responses` source from rows visible before `as_of`, with one cursor per form."""
    responses = landing.table(RESPONSES).declare(name="responses")
    visible_responses = (
        responses.where(F.col("visible_at") < as_of) if as_of else responses
    )
    cursor_cols = "form_id", "submitted_at"
    fetch = make_incremental_replay_fetcher(visible_responses.rows, *cursor_cols)
    return TimeCursorSource(
        fetch, responses.spec, state, SyncRun("forms"), *cursor_cols
    )


def _sync_endpoints(
    landing: Landed,
    warehouse: Warehouse,
    run: SyncRun,
    list_endpoints: Sequence[Endpoint],
    clients_of: str | None = None,
) -> list[str]:
    """Sync the endpoints for every client recorded for `clients_of` (default: first endpoint)."""
    pages_df = landing.rows(PAGES)
    client_pages_df = pages_df.where(
        F.col("endpoint") == (clients_of or list_endpoints[0].spec.name)
    )
    source = ListApiSource(
        make_replay_page_fetcher(ensure_min_partitions(pages_df)),
        list_endpoints,
        client_pages_df.select("scope_id"),
        run,
    )
    return sync(landing.spark, [source], [Destination(warehouse, WriteMode.OVERWRITE)])
