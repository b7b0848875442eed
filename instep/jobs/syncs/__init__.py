"""Jobs that sync a cloud inventory from its message feed or instance extracts."""

from instep.jobs.syncs.destinations import (
    sync_deletes_to_destinations,
    sync_destination_summaries,
    sync_document_and_graph_stores,
    sync_rolling_history,
)
from instep.jobs.syncs.instances import (
    sync_fan_out,
    sync_instances_transformed,
    sync_restart_after_failure,
    sync_sharded,
    sync_snapshot_groups,
)

__all__ = [
    "sync_deletes_to_destinations",
    "sync_destination_summaries",
    "sync_document_and_graph_stores",
    "sync_fan_out",
    "sync_instances_transformed",
    "sync_restart_after_failure",
    "sync_rolling_history",
    "sync_sharded",
    "sync_snapshot_groups",
]
