"""Tests for sources that call an API from the executors, using a stub function as the API."""

import json
from datetime import UTC, datetime

import pytest

from instep.functions.times import utc
from instep.model import ColumnSpec, TableSpec
from instep.operators.lineage import SyncRun
from instep.plans.destination import Destination
from instep.plans.selection import Selection
from instep.plans.sync import sync
from instep.sources.id_api import IdRange, make_live_fetcher, scan_ids
from instep.sources.incremental import IdCursorSource
from instep.sources.list_api import Endpoint, ListApiSource
from instep.sources.live_pages import LivePageFetcher
from instep.sources.pages import PaginationConfig
from instep.sources.retries import RetryPolicy
from instep.sources.shards import Shard, ShardedSource
from tests.support import assert_same_rows, frame, records

NO_WAIT_RETRIES = RetryPolicy(max_attempts=3, first_wait_seconds=0)
ONLY_SHOPS = Selection(["shops"])

ENDPOINTS = [
    Endpoint(
        TableSpec("shops", [ColumnSpec("shop", path="id")], ["shop"]), scope="owner"
    ),
    Endpoint(
        TableSpec("sales", [ColumnSpec("sale", path="id")], ["sale"], parent="shops"),
        scope="shop",
        paging=PaginationConfig(records="items", link="pages", numbered=True),
    ),
]


def test_id_requests_are_retried_up_to_max_attempts(spark):
    failed_ids = set()

    def request(record_id):
        if record_id == 2 and record_id not in failed_ids:
            failed_ids.add(record_id)
            raise ConnectionError("made-up outage")
        return {3: 404, 4: 503, 5: 403}.get(record_id, 200), "{}"

    responses_df = scan_ids(
        make_live_fetcher(spark, request, NO_WAIT_RETRIES), IdRange(1, 6, skip=[6])
    )

    expected_loaded = [(1, "loaded", 1), (2, "loaded", 2)]
    expected_not_loaded = [(3, "missing", 1), (4, "gave_up", 3), (5, "failed", 1)]
    assert_same_rows(
        responses_df.select("id", "outcome", "attempt"),
        expected_loaded + expected_not_loaded,
    )


def make_shop_api(spark, run, shops_by_owner, looping_owner=None):
    """Build a source that returns one shop per page. The last cursor repeats for `looping_owner`."""

    def request(endpoint, scope, token):
        if endpoint == "sales":
            return 200, json.dumps({"items": [{"id": f"{scope}{token}"}], "pages": 3})
        offset = int(token or 0)
        final_cursor = str(offset) if scope == looping_owner else None
        cursor = (
            str(offset + 1) if offset + 1 < len(shops_by_owner[scope]) else final_cursor
        )
        return 200, json.dumps(
            {"shops": [{"id": shops_by_owner[scope][offset]}], "cursor": cursor}
        )

    owners_df = frame(spark, "owner string", zip(shops_by_owner))
    return ListApiSource(
        LivePageFetcher(request, NO_WAIT_RETRIES, tasks=2), ENDPOINTS, owners_df, run
    )


@pytest.mark.parametrize(("broken", "left"), [(None, "abc"), ("ann", "abcd")])
def test_rows_of_missing_scope_are_deleted_only_if_all_other_listings_complete(
    spark, warehouse, broken, left
):
    first_source = make_shop_api(
        spark, SyncRun("shops", utc(2024, 1, 1)), {"ann": "ab", "bo": "cd"}
    )
    second_source = make_shop_api(
        spark, SyncRun("shops", utc(2024, 1, 2)), {"ann": "ab", "bo": "c"}, broken
    )

    for source in (first_source, second_source):
        sync(spark, [source], [Destination(warehouse)], Selection(["sales"]))

    assert "shops" not in warehouse.names()
    expected_sales = [(f"{shop}{page}",) for shop in left for page in "123"]
    assert_same_rows(warehouse.read("sales").select("sale"), expected_sales)
    errors_df = warehouse.read("list_errors").select("scope_id", "ending")
    assert_same_rows(errors_df, [(broken, "loop")] if broken else [])


def test_complete_listing_deletes_stale_rows_even_if_another_listing_fails(
    spark, warehouse
):
    first_source = make_shop_api(
        spark, SyncRun("shops", utc(2024, 1, 1)), {"ann": "abx", "bo": "cd"}
    )
    second_source = make_shop_api(
        spark, SyncRun("shops", utc(2024, 1, 2)), {"ann": "ab", "bo": "c"}, "ann"
    )

    for source in (first_source, second_source, first_source):
        sync(spark, [source], [Destination(warehouse)], ONLY_SHOPS)

    assert_same_rows(warehouse.read("shops").select("shop"), zip("abxc"))


def test_each_shard_reads_only_its_own_clients_and_deletes_only_its_own_rows(
    spark, warehouse
):
    def sync_shard(shard_num, day, shops):
        source = make_shop_api(spark, SyncRun("shops", utc(2024, 1, day)), shops)
        sync(
            spark,
            [ShardedSource(source, Shard(shard_num, 2))],
            [Destination(warehouse)],
            ONLY_SHOPS,
        )
        return {row["shop"] for row in records(warehouse.read("shops"))}

    shops_by_owner = {owner: owner for owner in "abcdef"}
    first_shard_shops = sync_shard(1, 1, shops_by_owner)

    assert 0 < len(first_shard_shops) < len(shops_by_owner)
    assert sync_shard(2, 2, shops_by_owner) == set(shops_by_owner)
    assert sync_shard(2, 3, {}) == first_shard_shops


def test_finds_start_time_in_large_id_range_by_probing(spark, warehouse):
    def request(record_id):
        return (200, json.dumps({"time": record_id})) if record_id % 7 else (404, None)

    spec = TableSpec(
        "items", [ColumnSpec("id", "int64"), ColumnSpec("time", "unix_time")], ["id"]
    )
    fetch = make_live_fetcher(spark, request, NO_WAIT_RETRIES)
    start_options = {
        "time_column": "time",
        "start_time": datetime.fromtimestamp(10**9 - 9, UTC),
    }
    source = IdCursorSource(
        fetch,
        spec,
        warehouse,
        SyncRun("api"),
        10**9,
        ids_follow_time=True,
        **start_options,
    )

    sync(spark, [source], [Destination(warehouse)])

    expected = [(n,) for n in range(10**9 - 9, 10**9 + 1) if n % 7]
    assert_same_rows(warehouse.read("items").select("id"), expected)
