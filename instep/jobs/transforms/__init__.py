"""Row-level transforms: reshaping, masking, cleaning and user-defined functions."""

from instep.jobs.transforms.columns import (
    change_case,
    conform_types,
    drop_rows,
    mask_columns,
    reshape_columns,
)
from instep.jobs.transforms.documents import (
    change_case_json_paths,
    expand_containers,
    flatten_json,
    flatten_json_timestamps,
    mask_json_paths,
    mask_sensitive_columns,
    remove_json_paths,
    sanitize_json_keys,
    strip_nul,
)
from instep.jobs.transforms.user_functions import (
    resolve_child_rows,
    resolve_column,
    transform_batches,
)

__all__ = [
    "change_case",
    "change_case_json_paths",
    "conform_types",
    "drop_rows",
    "expand_containers",
    "flatten_json",
    "flatten_json_timestamps",
    "mask_columns",
    "mask_json_paths",
    "mask_sensitive_columns",
    "remove_json_paths",
    "reshape_columns",
    "resolve_child_rows",
    "resolve_column",
    "sanitize_json_keys",
    "strip_nul",
    "transform_batches",
]
