"""Transforms that apply user-defined Python functions."""

import json
from collections.abc import Callable, Iterable, Iterator, Mapping
from datetime import datetime, timedelta
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from instep.functions.times import MAX_UNIX_SECONDS, MIN_UNIX_SECONDS, utc
from instep.jobs.datasets import POST_FETCHES, POSTS, RESPONSES, Landed, columns
from instep.model import TableSpec
from instep.operators import user_code
from instep.operators.children import resolve_child_table
from instep.operators.merge import get_latest_rows

ANSWERS = TableSpec(
    "answers",
    columns(answer_no="int32", field_id="utf8", answer_type="utf8", answer_text="utf8"),
)


def posting_time(body: str | None) -> datetime | None:
    """Parse the `time` field (Unix seconds) of a post's raw JSON body into a datetime."""
    seconds = _get_typed_member(_try_parse_json(body), "time", int)
    if seconds is None or not MIN_UNIX_SECONDS <= seconds <= MAX_UNIX_SECONDS:
        return None
    return utc(1970, 1, 1) + timedelta(seconds=seconds)


def answer_rows(answers: str | None) -> Iterator[dict[str, Any]]:
    """Yield one row per answer in a response. An answer's `type` is the key holding its value."""
    parsed_answers = _try_parse_json(answers)
    for index, answer in enumerate(
        parsed_answers if isinstance(parsed_answers, list) else []
    ):
        answer_type = _get_typed_member(answer, "type", str)
        value = _get_typed_member(answer, answer_type, str, int, bool, dict)
        if isinstance(value, dict):
            value = _get_typed_member(value, "label", str)
        yield {
            "answer_no": index,
            "field_id": _get_typed_member(
                _get_typed_member(answer, "field", dict), "id", str
            ),
            "answer_type": answer_type,
            "answer_text": json.dumps(value) if isinstance(value, int) else value,
        }


def link_statistics(posts: pa.RecordBatch) -> pa.RecordBatch:
    """Drop dead and deleted posts and return the text size in bytes and URL host of the rest."""
    posts = posts.filter(
        pc.invert(pc.or_kleene(posts["dead"], posts["deleted"]).fill_null(False))
    )
    site = pc.struct_field(
        pc.extract_regex(posts["url"], "://(?P<site>[^/?#]*)"), "site"
    )
    return pa.record_batch(
        {
            "seq": posts["seq"],
            "post_id": posts["post_id"],
            "text_bytes": pc.binary_length(posts["body_text"]).cast(pa.int64()),
            "site": pc.ascii_lower(site),
        }
    )


def resolve_column(
    spark: SparkSession,
    data_dir: str,
    function: Callable[[str | None], Any] = posting_time,
    name: str = "posted_at",
    data_type: str = "timestamp",
) -> DataFrame:
    """Derive a column by applying `function` to the raw body of every successful fetch."""
    fetches = Landed(spark, data_dir).table(POST_FETCHES).where("http_status = 200")
    resolved = user_code.resolve_column(
        fetches, name, data_type, function, inputs=["body"]
    )
    return resolved.select("post_id", "attempt", name).rows


def resolve_child_rows(
    spark: SparkSession,
    data_dir: str,
    function: Callable[[str | None], Iterable[Mapping[str, Any]]] = answer_rows,
    child: TableSpec = ANSWERS,
) -> DataFrame:
    """Expand each response's answers with `function` into child rows that inherit its key."""
    inherited_columns = [*RESPONSES.key, "submitted_at"]
    responses = (
        Landed(spark, data_dir)
        .table(RESPONSES)
        .select(*inherited_columns, "visible_at", "answers")
    )
    parents = get_latest_rows(responses)
    children = resolve_child_table(
        parents, child, function, ["answers"], inherited_columns
    )
    position_column, *value_columns = child.names
    return children.select(
        *RESPONSES.key, position_column, "submitted_at", *value_columns
    ).rows


def transform_batches(
    spark: SparkSession,
    data_dir: str,
    function: Callable[[pa.RecordBatch], pa.RecordBatch] = link_statistics,
    inputs: Iterable[str] = ("seq", "post_id", "body_text", "url", "dead", "deleted"),
) -> DataFrame:
    """Apply `function` to each Arrow record batch of posts. Only the `inputs` columns are read."""
    posts = Landed(spark, data_dir).table(POSTS).select(*inputs)
    return user_code.transform_batches(posts, function).rows


def _try_parse_json(text: str | None) -> Any:
    """Parse strict JSON or return None. `parse_constant=int` rejects NaN and Infinity."""
    try:
        return json.loads(text or "", parse_constant=int)
    except (ValueError, RecursionError):
        return None


def _get_typed_member(document: Any, key: str | None, *allowed_types: type) -> Any:
    value = document.get(key) if isinstance(document, dict) else None
    return value if type(value) in allowed_types else None
