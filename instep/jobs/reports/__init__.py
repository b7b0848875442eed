"""Reports on synced tables and sync runs."""

from instep.jobs.reports.forum import (
    latest_remote_jobs,
    term_mentions,
    top_commenters,
    top_stories_for_site,
)
from instep.jobs.reports.machines import (
    instance_history,
    oldest_instances,
    snapshot_changes,
)
from instep.jobs.reports.runs import table_duration_percentiles, table_metrics

__all__ = [
    "instance_history",
    "latest_remote_jobs",
    "oldest_instances",
    "snapshot_changes",
    "table_duration_percentiles",
    "table_metrics",
    "term_mentions",
    "top_commenters",
    "top_stories_for_site",
]
