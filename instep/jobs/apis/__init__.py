"""Ingestion jobs for recorded APIs: id scans, paginated lists, time cursors and spreadsheets."""

from instep.jobs.apis.cursors import sync_incremental_sources
from instep.jobs.apis.lists import (
    scan_page_chains,
    sync_forms,
    sync_forms_delete_stale,
    sync_location_invoices,
    sync_merchant_tables,
    sync_payments,
    sync_responses_incremental,
    sync_workspace_repositories,
)
from instep.jobs.apis.posts import (
    scan_id_range,
    sync_posts_from_start_time,
    sync_posts_incremental,
)
from instep.jobs.apis.sheets import (
    normalize_sheet_cells,
    normalize_sheet_dates,
    sync_sheet_tables,
)

__all__ = [
    "normalize_sheet_cells",
    "normalize_sheet_dates",
    "scan_id_range",
    "scan_page_chains",
    "sync_forms",
    "sync_forms_delete_stale",
    "sync_incremental_sources",
    "sync_location_invoices",
    "sync_merchant_tables",
    "sync_payments",
    "sync_posts_from_start_time",
    "sync_posts_incremental",
    "sync_responses_incremental",
    "sync_sheet_tables",
    "sync_workspace_repositories",
]
