"""Delete stale rows (no longer present in the source) and expired rows (past their TTL)."""

from collections.abc import Collection
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from instep.datatypes import quote
from instep.functions.times import utc
from instep.model import SOURCE_NAME, SYNC_TIME


def delete_stale(df: DataFrame, source_name: str, sync_time: datetime) -> DataFrame:
    """Delete a source's rows synced before `sync_time`. Keep rows with a null source or time."""
    source_col = F.col(SOURCE_NAME)
    sync_time_col = F.col(SYNC_TIME)
    return df.where(
        ~source_col.eqNullSafe(source_name)
        | sync_time_col.isNull()
        | (sync_time_col >= sync_time)
    )


def get_latest_syncs(completed_syncs_df: DataFrame) -> DataFrame:
    """Return the latest completed sync time, grouped by source name and any other columns."""
    group_columns = [name for name in completed_syncs_df.columns if name != SYNC_TIME]
    return completed_syncs_df.groupBy(group_columns).agg(
        F.max(SYNC_TIME).alias(SYNC_TIME)
    )


def delete_stale_by_cutoffs(df: DataFrame, cutoffs_df: DataFrame) -> DataFrame:
    """Delete stale rows for multiple sources at once.

    `cutoffs_df` holds the latest completed sync time per source name and any scope columns it
    shares with `df`, such as a table name. A cutoff with a null scope applies to the whole source.
    """
    fresh_df = mark_stale(df, cutoffs_df, "_is_stale").where("NOT _is_stale")
    return fresh_df.selectExpr(*map(quote, df.columns))


def nullify_stale_columns(
    df: DataFrame, cutoffs_df: DataFrame, column_names: Collection[str]
) -> DataFrame:
    """Set the given columns to null in rows that `delete_stale_by_cutoffs` would delete."""
    select_exprs = [
        f"IF(_is_stale, NULL, {quote(c)})" if c in column_names else quote(c)
        for c in df.columns
    ]
    return (
        mark_stale(df, cutoffs_df, "_is_stale")
        .selectExpr(*select_exprs)
        .toDF(*df.columns)
    )


def mark_stale(df: DataFrame, cutoffs_df: DataFrame, flag_column: str) -> DataFrame:
    """Add a boolean column flagging the rows that `delete_stale_by_cutoffs` would delete."""
    scope_columns = [
        column
        for column in cutoffs_df.columns
        if column not in (SOURCE_NAME, SYNC_TIME)
    ]
    joined_df, is_stale = df, f"{SYNC_TIME} < _cutoff"
    if scope_columns:
        scoped_cutoffs_df = cutoffs_df.withColumnRenamed(SYNC_TIME, "_scoped_cutoff")
        joined_df = joined_df.join(
            scoped_cutoffs_df, [SOURCE_NAME, *scope_columns], "left"
        )
        is_stale += f" OR {SYNC_TIME} < _scoped_cutoff"
        cutoffs_df = cutoffs_df.where(
            " AND ".join(f"{quote(column)} IS NULL" for column in scope_columns)
        )
    source_cutoffs_df = cutoffs_df.selectExpr(SOURCE_NAME, f"{SYNC_TIME} AS _cutoff")
    joined_df = joined_df.join(source_cutoffs_df, SOURCE_NAME, "left")
    return joined_df.selectExpr(
        *map(quote, df.columns), f"({is_stale}) IS TRUE AS {flag_column}"
    )


def get_sync_time_or_epoch() -> Column:
    """Return a row's sync time, or the Unix epoch if it is null."""
    return F.coalesce(SYNC_TIME, F.lit(utc(1970, 1, 1)))


def expires_at(time_to_live: timedelta) -> Column:
    """Return a row's expiration timestamp."""
    ttl_micros = time_to_live // timedelta(microseconds=1)
    return F.timestamp_micros(F.unix_micros(get_sync_time_or_epoch()) + ttl_micros)


def expire(df: DataFrame, time_to_live: timedelta, now: datetime) -> DataFrame:
    """Keep rows that expire after `now`, using a simple filter that allows predicate pushdown."""
    if time_to_live <= timedelta(0):
        raise ValueError("the time to live must be positive")
    cutoff = now - time_to_live
    is_unexpired = F.col(SYNC_TIME) > cutoff
    return df.where(
        is_unexpired | F.isnull(SYNC_TIME) if cutoff < utc(1970, 1, 1) else is_unexpired
    )
