"""Table maintenance jobs: upserts, deletes, row expiration and constraint checks."""

from instep.jobs.upkeep.constraints import check_constraints
from instep.jobs.upkeep.deletes import (
    cascade_delete,
    delete_matching_rows,
    delete_stale_rows,
    expire_rows,
)
from instep.jobs.upkeep.merges import assign_row_ids, upsert_by_row_id, upsert_instances

__all__ = [
    "assign_row_ids",
    "cascade_delete",
    "check_constraints",
    "delete_matching_rows",
    "delete_stale_rows",
    "expire_rows",
    "upsert_by_row_id",
    "upsert_instances",
]
