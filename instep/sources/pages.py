"""Parse and traverse paginated API responses.

A page is one request, keyed by `endpoint`, `scope_id` and `page_token`, with its `http_status` and
`body`. Each page points to the next, so the pages of a list form a linked list within an unordered
table. The page order is resolved from the tokens alone, and the bodies are joined back afterwards.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from instep.frames import with_columns_evaluated_once
from instep.functions import json_values
from instep.operators.chains import rank_linked_lists
from instep.sources.retries import OK

LIST_KEY = ["endpoint", "scope_id"]
PAGE_KEY = [*LIST_KEY, "page_token"]
PAGE_SCHEMA = (
    "endpoint string, scope_id string, page_token string, http_status int, body string"
)


@dataclass(frozen=True)
class PaginationConfig:
    """Pagination settings for a list endpoint.

    Attributes:
        records: the JSON field that holds a page's records. If None, the endpoint name is used.
        link: the JSON field that holds the next page's token or link, or the page count.
        numbered: whether tokens are 1-based page numbers, in which case `link` is the page count.
    """

    records: str | None = None
    link: str = "cursor"
    numbered: bool = False

    @property
    def first_token(self) -> str:
        return "1" if self.numbered else ""

    def next_token(self, members: Column, token: Column) -> Column:
        """Return the next page token from a page's top-level JSON fields, or null on the last page."""
        link = F.try_element_at(members, F.lit(self.link))
        if not self.numbered:
            return F.nullif(json_values.read(link), F.lit(""))
        page_number = token.try_cast("bigint")
        return F.when(
            page_number < json_values.read(link, (), "int64"), page_number + 1
        ).cast("string")

    def listed(self, members: Column) -> Column:
        """Return the records field from a page's top-level JSON fields."""
        return F.try_element_at(
            members, F.lit(self.records) if self.records else F.col("endpoint")
        )


def parse_pages(pages: DataFrame, paging: Mapping[str, PaginationConfig]) -> DataFrame:
    """Parse each response body once. Endpoints missing from `paging` use cursor pagination.

    Returns:
        Each page's list key, `token`, `next_token`, `is_first`, `failure` (if any) and `elements`.
    """
    members = F.col("members")
    token = F.col("page_token")
    is_ok = F.col("http_status").eqNullSafe(OK)
    failure = F.when(~is_ok, "http_error").when(members.isNull(), "bad_body")
    parsed_df = with_columns_evaluated_once(
        pages, members=json_values.parse_object(F.when(is_ok, F.col("body")))
    )
    return parsed_df.select(
        *LIST_KEY,
        token.alias("token"),
        _select_by_endpoint(
            paging, lambda config: config.next_token(members, token)
        ).alias("next_token"),
        _select_by_endpoint(paging, lambda config: token == config.first_token).alias(
            "is_first"
        ),
        failure.alias("failure"),
        json_values.elements(
            _select_by_endpoint(paging, lambda config: config.listed(members))
        ).alias("elements"),
    )


def traverse_pages(parsed_df: DataFrame) -> DataFrame:
    """Traverse each list from its first page until it ends, fails or enters a cycle.

    Returns:
        One row per distinct parsed page, with a `records` count in place of `elements`, and its
        `position` in the list, which is null for unreachable pages.
    """
    links_df = parsed_df.withColumn("records", F.array_size("elements")).drop(
        "elements"
    )
    return rank_linked_lists(links_df.distinct(), LIST_KEY)


def summarize_list_outcomes(traversed_df: DataFrame) -> DataFrame:
    """Summarize how much of each list was read and why pagination stopped.

    Returns:
        The list key, the counts of successfully read `pages`, their `records` and `unread_pages`,
        and the `ending`: `complete`, `loop`, `absent`, `http_error` or `bad_body`.
    """
    is_reachable = F.col("position").isNotNull()
    was_read = is_reachable & F.col("failure").isNull()
    last_page = F.max_by(F.struct("failure", "next_token"), "position")
    totals_df = traversed_df.groupBy(LIST_KEY).agg(
        last_page["failure"].alias("failure"),
        last_page["next_token"].alias("token"),
        F.count_if(was_read).alias("pages"),
        F.zeroifnull(F.sum(F.when(was_read, F.col("records")))).alias("records"),
        F.count_if(~was_read).alias("unread_pages"),
    )
    visited_tokens_df = traversed_df.where(is_reachable).select(
        *LIST_KEY, "token", F.lit(True).alias("loops")
    )
    outcome = F.coalesce(
        "failure",
        F.when(F.col("loops"), "loop")
        .when((F.col("pages") > 0) & F.col("token").isNull(), "complete")
        .otherwise("absent"),
    )
    return totals_df.join(visited_tokens_df, [*LIST_KEY, "token"], "left").select(
        *LIST_KEY, outcome.alias("ending"), "pages", "records", "unread_pages"
    )


def extract_list_records(parsed_df: DataFrame, traversed_df: DataFrame) -> DataFrame:
    """Explode reachable pages to one row per `record`, with its page `position` and index `place`."""
    join_keys = [*LIST_KEY, "token"]
    positions_df = traversed_df.where("position IS NOT NULL AND records > 0").select(
        *join_keys, "position"
    )
    pages_df = (
        parsed_df.select(*join_keys, "elements")
        .dropDuplicates(join_keys)
        .join(positions_df, join_keys)
    )
    records_df = pages_df.select(
        *join_keys, "position", F.posexplode("elements").alias("place", "record")
    )
    return records_df.withColumnRenamed("token", "page_token")


def _select_by_endpoint(
    paging: Mapping[str, PaginationConfig],
    build_expr: Callable[[PaginationConfig], Column],
) -> Column:
    expr = build_expr(PaginationConfig())
    for endpoint, config in paging.items():
        if config != PaginationConfig():
            expr = F.when(F.col("endpoint") == endpoint, build_expr(config)).otherwise(
                expr
            )
    return expr
