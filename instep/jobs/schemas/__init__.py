"""Schema evolution jobs: migrate stored tables and compare connector releases."""

from instep.jobs.schemas.migrations import migrate_forced, migrate_safe
from instep.jobs.schemas.releases import conform_names, migrate_plan, schema_drift

__all__ = [
    "conform_names",
    "migrate_forced",
    "migrate_plan",
    "migrate_safe",
    "schema_drift",
]
