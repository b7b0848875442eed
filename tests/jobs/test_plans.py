"""Test the physical plan properties that jobs need to scale to large, skewed tables."""

import re
from contextlib import ExitStack

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from instep.frames import join_lookup, stage
from instep.jobs import apis, reports, syncs, transforms, vectors
from instep.model import SOURCE_NAME, SYNC_TIME, Table
from instep.operators.merge import drop_superseded, upsert
from instep.operators.retention import delete_stale_by_cutoffs
from tests.support import get_physical_plan, session_setting

# Disable auto-broadcast and lower the AQE skew thresholds so that a few thousand rows behave
# like a large table with a hot key.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture
def as_if_large(spark):
    with ExitStack() as stack:
        for setting in LARGE_TABLE_SETTINGS.items():
            stack.enter_context(session_setting(spark, *setting))
        yield


def test_upsert_uses_single_shuffle_with_partial_aggregation(spark):
    df = spark.range(100).selectExpr("id % 3 AS k", "id AS v")

    plan = get_physical_plan(upsert(df.withColumn("extra", F.lit(1)), df, ["k"], ["v"]))

    assert len(re.findall(r"\) Exchange", plan)) == 1
    assert "partial_max_by" in plan


def test_drop_superseded_prunes_hot_key_before_shuffle(spark):
    df = spark.range(0, 100, 1, 4).selectExpr("least(id, 1) AS k", "id AS v")

    latest_df = drop_superseded(Table.of("t", df, key=["k"], version=["v"])).rows

    assert re.search(
        r"Exchange \(\d+\)\W+WindowGroupLimit", get_physical_plan(latest_df)
    )
    assert sorted(latest_df.collect()) == [(0, 0), (1, 99)]


def test_join_to_own_aggregate_uses_skew_join(spark, as_if_large):
    df = spark.range(0, 30_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS k", "md5(string(id))"
    )
    joined_df = join_lookup(df, df.groupBy("k").count(), ["k"], "inner")

    assert len(joined_df.collect()) == 30_000
    assert "skew=true" in get_physical_plan(joined_df)


@pytest.fixture
def write_plans(monkeypatch):
    """Capture the physical plan of every Parquet write, keyed by output path."""
    plans = {}
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, folder, **options):
        plans[folder] = writer._df._jdf.queryExecution().executedPlan().toString()
        original_parquet(writer, folder, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return plans


def test_sync_merges_and_deletes_stale_rows_in_single_shuffle(
    spark, built_dir, write_plans
):
    syncs.sync_restart_after_failure(spark, built_dir)

    merge_plans = [
        plan for path, plan in write_plans.items() if "/tables/instances/" in path
    ]
    assert merge_plans
    for plan in merge_plans:
        assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == ["arn"]
        assert "SortMergeJoin" not in plan


@pytest.mark.parametrize(
    ("job", "column"),
    [(transforms.flatten_json, "details"), (apis.sync_payments, "body")],
)
def test_json_is_validated_in_only_one_plan(spark, built_dir, write_plans, job, column):
    result = job(spark, built_dir)

    plans = [*write_plans.values(), get_physical_plan(result)]
    assert sum(f"{column}#" in plan and "parseJson" in plan for plan in plans) == 1


def test_delete_stale_uses_skew_join_when_cutoffs_cannot_be_broadcast(
    spark, as_if_large
):
    metadata_exprs = [
        f"string(IF(id % 3 = 0, 0, id)) {SOURCE_NAME}",
        f"timestamp(id) {SYNC_TIME}",
    ]
    df = spark.range(0, 30_000, 1, 8).selectExpr(*metadata_exprs, "md5(string(id))")
    retained_df = delete_stale_by_cutoffs(
        df, stage(spark.range(3, 4).selectExpr(*metadata_exprs))
    )

    assert len(retained_df.collect()) == 29_999
    assert "skew=true" in get_physical_plan(retained_df)
