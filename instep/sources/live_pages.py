"""Fetch paginated lists from a live API on the executors."""

import json
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from instep.frames import ddl_to_arrow_schema, stage
from instep.functions import json_values
from instep.sources.pages import LIST_KEY, PAGE_KEY, PAGE_SCHEMA, PaginationConfig
from instep.sources.retries import DEFAULT_RETRY_POLICY, OK, Response, RetryPolicy

# Takes an endpoint, a scope id and a page token.
PageRequest = Callable[[str, str, str], Response]


class LivePageFetcher:
    """Fetches and stages the pages of the requested lists, so they can be reread without refetching.

    Lists are fetched in parallel. Token-based pagination is sequential within a list. With
    page-number pagination, the first page provides the page count and the remaining pages are
    distributed across tasks.
    """

    def __init__(
        self,
        request: PageRequest,
        retry_policy: RetryPolicy = DEFAULT_RETRY_POLICY,
        tasks: int | None = None,
    ) -> None:
        self._request = request
        self._retries = retry_policy
        self._tasks = tasks

    def __call__(
        self, lists: DataFrame, paging: Mapping[str, PaginationConfig]
    ) -> DataFrame:
        numbered_configs = {
            name: config for name, config in paging.items() if config.numbered
        }
        first_token = F.when(F.col("endpoint").isin(*numbered_configs), "1").otherwise(
            ""
        )
        pages_df = initial_pages_df = self._fetch(
            lists.select(*LIST_KEY, first_token), paging
        )
        for name, config in numbered_configs.items():
            page_count = json_values.read(
                json_values.parse(F.col("body")), [config.link], "int64"
            )
            has_more = (
                (F.col("endpoint") == name)
                & (F.col("http_status") == OK)
                & (page_count > 1)
            )
            page_numbers = F.sequence(F.lit(2), page_count).cast("array<string>")
            remaining_keys_df = initial_pages_df.where(has_more).select(
                *LIST_KEY, F.explode(page_numbers)
            )
            pages_df = pages_df.union(self._fetch(remaining_keys_df, paging))
        return pages_df

    def _fetch(
        self, start_keys_df: DataFrame, paging: Mapping[str, PaginationConfig]
    ) -> DataFrame:
        schema = ddl_to_arrow_schema(PAGE_SCHEMA)

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for start_key in (row for batch in batches for row in batch.to_pylist()):
                for page in self._follow(start_key, paging[start_key["endpoint"]]):
                    yield pa.RecordBatch.from_pylist([page], schema)

        num_partitions = (
            self._tasks or start_keys_df.sparkSession.sparkContext.defaultParallelism
        )
        return stage(
            start_keys_df.toDF(*PAGE_KEY)
            .repartition(num_partitions, *PAGE_KEY)
            .mapInArrow(fetch_partition, PAGE_SCHEMA)
        )

    def _follow(
        self, start_key: dict[str, str], paging: PaginationConfig
    ) -> Iterator[dict[str, Any]]:
        token = start_key["page_token"]
        seen_tokens = set()
        while token is not None and token not in seen_tokens:
            seen_tokens.add(token)
            request_page = partial(
                self._request, start_key["endpoint"], start_key["scope_id"], token
            )
            *_, response = self._retries.attempts(request_page)
            yield {**start_key, "page_token": token, **response._asdict()}
            token = (
                None if paging.numbered else _extract_next_token(response, paging.link)
            )


def _extract_next_token(response: Response, token_field: str) -> str | None:
    try:
        token = (
            json.loads(response.body)[token_field]
            if response.http_status == OK
            else None
        )
    except (ValueError, TypeError, KeyError):
        return None
    return token if token and isinstance(token, str) else None
