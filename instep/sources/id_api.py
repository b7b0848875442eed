"""Fetch records from APIs that return one record per numeric id."""

from collections.abc import Callable, Collection, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from instep.frames import ddl_to_arrow_schema, with_columns_evaluated_once, stage
from instep.functions import json_values
from instep.model import Table, TableSpec
from instep.operators.merge import latest
from instep.operators.records import project_columns
from instep.sources.retries import (
    DEFAULT_RETRY_POLICY,
    NOT_FOUND,
    OK,
    Response,
    RetryPolicy,
    is_final_status,
)

ATTEMPT_SCHEMA = "id bigint, attempt int, http_status int, body string"

# Column path that selects the entire raw response body.
ROOT_PATH = "."

# A retried task refetches all of its ids, so cap the number of ids per task in a live fetch.
IDS_PER_TASK = 10_000


@dataclass(frozen=True)
class IdRange:
    """Ids from `first` to `last` inclusive, in increments of `step`, excluding those in `skip`.

    A bound of None leaves that end of the range open.
    """

    first: int | None = None
    last: int | None = None
    skip: Collection[int] = ()
    step: int = 1

    def contains(self, value: Column) -> Column:
        condition = ~value.isin(*self.skip) if self.skip else F.lit(True)
        if self.first is not None:
            condition &= value >= self.first
        if self.last is not None:
            condition &= value <= self.last
        if self.step > 1:
            condition &= (value - self.first) % self.step == 0
        return condition


# Returns one ATTEMPT_SCHEMA row per request attempt for each id in a range.
IdFetcher = Callable[[IdRange], DataFrame]


def make_replay_fetcher(attempts: DataFrame) -> IdFetcher:
    """Create a fetcher that replays recorded attempts, pushing the id filter down to the scan."""
    return lambda id_range: attempts.where(id_range.contains(F.col("id")))


def make_live_fetcher(
    spark: SparkSession,
    request: Callable[[int], Response],
    retry_policy: RetryPolicy = DEFAULT_RETRY_POLICY,
    requests_per_task: int = 16,
) -> IdFetcher:
    """Create a fetcher that calls `request` for each id on the executors and stages the responses."""
    schema = ddl_to_arrow_schema(ATTEMPT_SCHEMA)

    def fetch_with_retries(record_id: int) -> list[dict]:
        responses = enumerate(
            retry_policy.attempts(lambda: request(record_id)), start=1
        )
        return [
            {"id": record_id, "attempt": n, **response._asdict()}
            for n, response in responses
        ]

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(requests_per_task) as pool:
            for batch in batches:
                attempts_per_id = pool.map(fetch_with_retries, batch["id"].to_pylist())
                yield pa.RecordBatch.from_pylist(
                    [row for rows in attempts_per_id for row in rows], schema
                )

    def fetch(id_range: IdRange) -> DataFrame:
        if id_range.first is None or id_range.last is None:
            raise ValueError("a live fetch needs a first and a last id")
        parallelism = spark.sparkContext.defaultParallelism
        num_partitions = max(
            parallelism,
            (id_range.last - id_range.first) // id_range.step // IDS_PER_TASK + 1,
        )
        ids_df = spark.range(
            id_range.first, id_range.last + 1, id_range.step, num_partitions
        )
        return stage(
            ids_df.where(id_range.contains(F.col("id"))).mapInArrow(
                fetch_partition, ATTEMPT_SCHEMA
            )
        )

    return fetch


def scan_ids(
    fetch: IdFetcher,
    id_range: IdRange,
    retry_policy: RetryPolicy = DEFAULT_RETRY_POLICY,
) -> DataFrame:
    """Fetch a range of ids and classify each requested id by its first non-retryable response.

    Returns:
        `id`, `outcome`, the selected `attempt` and its `http_status`, and the `body` if loaded. The
        outcome is `loaded`, `missing`, `failed`, or `gave_up` if every attempt hit a retryable error.
    """
    status, body = F.col("http_status"), F.col("body")
    attempt = F.col("attempt").cast("bigint")
    attempts_df = (
        fetch(id_range)
        .where(attempt <= retry_policy.max_attempts)
        .withColumn("final", is_final_status(status))
        .withColumn("preference", F.when(F.col("final"), -attempt).otherwise(attempt))
    )
    outcome = (
        F.when(~F.col("final"), "gave_up")
        .when((status == OK) & json_values.is_object(body), "loaded")
        .when(
            (status == OK) & body.rlike(r"\A\s*null\s*\z") | (status == NOT_FOUND),
            "missing",
        )
        .otherwise("failed")
    )
    responses_df = with_columns_evaluated_once(
        latest(attempts_df, ["id"], ["final", "preference"]), outcome=outcome
    )
    loaded_body = F.when(F.col("outcome") == "loaded", body).alias("body")
    return responses_df.select("id", "outcome", "attempt", "http_status", loaded_body)


def decode_loaded_records(responses_df: DataFrame, spec: TableSpec) -> Table:
    """Decode `loaded` responses into a table whose first column, the key, is the requested id."""
    loaded_df = responses_df.where("outcome = 'loaded'")
    parsed_df = loaded_df.withColumn("record", json_values.members(F.col("body")))
    value_columns = project_columns(
        F.col("record"), [c for c in spec.columns[1:] if c.path != ROOT_PATH]
    )
    body_columns = [
        F.col("body").alias(c.name) for c in spec.columns if c.path == ROOT_PATH
    ]
    decoded_df = parsed_df.select(
        F.col("id").alias(spec.names[0]), *value_columns, *body_columns
    )
    return Table(spec, decoded_df).select(*spec.names)
