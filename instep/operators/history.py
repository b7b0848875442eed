"""Derive snapshot diffs and state periods from an append-mode history table."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from instep.model import SOURCE_NAME, SYNC_TIME


def snapshot_changes(
    df: DataFrame,
    snapshots_df: DataFrame,
    key: Sequence[str],
    compared: Sequence[str],
    order_by: str,
) -> DataFrame:
    """Diff each snapshot of a source against the previous one.

    Each row is used in two comparisons: as the new side for its own snapshot and as the old side
    for the next. A single aggregation both deduplicates each side and pairs the two.

    Args:
        df: rows with source name and sync time. Within a snapshot, the row with the greatest
            `order_by` is used for each key.
        snapshots_df: source name and sync time of each completed run. A snapshot may be empty.

    Returns:
        The source name and sync time of the later snapshot, the key, `change` (added, removed or
        changed), `changed_columns`, and each side's `order_by` value, prefixed `old_` and `new_`.
    """
    snapshot_key = [SOURCE_NAME, SYNC_TIME]
    window = Window.partitionBy(SOURCE_NAME).orderBy(SYNC_TIME)
    as_new_at = F.when(F.lag(SYNC_TIME).over(window).isNotNull(), F.col(SYNC_TIME))
    as_old_at = F.lead(SYNC_TIME).over(window)
    comparisons_df = (
        snapshots_df.select(snapshot_key)
        .distinct()
        .withColumn("roles", F.array(as_new_at, as_old_at))
    )

    is_new = F.col("compared_at") == F.col(SYNC_TIME)
    state = F.struct(order_by, *compared)
    old, new = F.col("old"), F.col("new")
    changed_columns = F.concat_ws(
        ",", *(F.when(~old[c].eqNullSafe(new[c]), c) for c in compared)
    )
    change_type = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return (
        df.join(comparisons_df, snapshot_key)
        .withColumn("compared_at", F.explode("roles"))
        .where(F.col("compared_at").isNotNull())
        .groupBy(SOURCE_NAME, "compared_at", *key)
        .agg(
            F.max(F.when(~is_new, state)).alias("old"),
            F.max(F.when(is_new, state)).alias("new"),
        )
        .where((change_type != "changed") | (changed_columns != ""))
        .select(
            SOURCE_NAME,
            F.col("compared_at").alias(SYNC_TIME),
            *key,
            change_type.alias("change"),
            F.when(change_type == "changed", changed_columns).alias("changed_columns"),
            old[order_by].alias(f"old_{order_by}"),
            new[order_by].alias(f"new_{order_by}"),
        )
    )


def build_state_periods(
    df: DataFrame,
    key: Sequence[str],
    tracked_columns: Sequence[str],
    order_by: str,
    bucket_duration: timedelta = timedelta(days=1),
) -> DataFrame:
    """Collapse each key's observations into periods of unchanged `tracked_columns` (SCD Type 2).

    To limit skew, periods are first computed within time buckets. Only the first and last period
    of a bucket can extend into another, so no task processes all observations of a hot key.

    Returns:
        The key, `first_seen`, `last_seen`, `replaced_at`, the tracked columns and `sightings`.
    """
    observations_df = (
        df.groupBy(*key, F.col(SYNC_TIME).alias("first_seen"))
        .agg(F.max_by(F.struct(*tracked_columns), order_by).alias("state"))
        .selectExpr(
            "*",
            "first_seen AS last_seen",
            "timestamp(NULL) AS replaced_at",
            "1L AS sightings",
        )
    )
    time_bucket = F.floor(
        F.unix_seconds("first_seen") / bucket_duration.total_seconds()
    )
    bucket_periods_df = _merge_adjacent_periods(observations_df, key, time_bucket)
    is_interior = (F.col("period") > 1) & F.col("replaced_at").isNotNull()
    periods_df = _merge_adjacent_periods(
        bucket_periods_df, key, F.when(is_interior, time_bucket)
    )
    return periods_df.select(
        *key, "first_seen", "last_seen", "replaced_at", "state.*", "sightings"
    )


def _merge_adjacent_periods(
    periods_df: DataFrame, key: Sequence[str], bucket: Column
) -> DataFrame:
    """Merge consecutive periods with the same state within each key and bucket.

    A period whose `replaced_at` is already set is closed and is not merged with the next.
    """
    window = Window.partitionBy(*key, "part").orderBy("first_seen")
    open_state = F.when(F.col("replaced_at").isNull(), F.col("state"))
    return (
        periods_df.withColumn("part", bucket)
        .withColumn(
            "starts", ~F.lag(open_state).over(window).eqNullSafe(F.col("state"))
        )
        .withColumn(
            "next_seen", F.coalesce("replaced_at", F.lead("first_seen").over(window))
        )
        .withColumn("period", F.count_if("starts").over(window))
        .groupBy(*key, "part", "period", "state")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.max_by("next_seen", "first_seen").alias("replaced_at"),
            F.sum("sightings").alias("sightings"),
        )
    )
