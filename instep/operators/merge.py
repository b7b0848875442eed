"""Deduplicate and upsert rows by key.

A merge is a single aggregation rather than a join or a window. Partial aggregation reduces each
task's input to one row per key before the shuffle, so skewed keys add no extra shuffle cost.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from instep.datatypes import quote
from instep.frames import column, union_all
from instep.model import Table
from instep.operators.retention import mark_stale

# Tombstone flag. A deleted row's key and version are kept so older versions cannot be reinserted.
DELETED = "_deleted"

_IS_NEW = "_merge_is_new"
_POSITION = "_merge_place"


def latest(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest `order_by`. Keys are null-safe.

    Ties are broken by a hash of the row's values. The choice is arbitrary but deterministic
    across runs and independent of partitioning.
    """
    value_columns = [name for name in df.columns if name not in key]
    return _select_top_ranked(
        df, key, [(value_columns, _build_rank_exprs(df, order_by))], df.columns
    )


def get_latest_rows(table: Table) -> Table:
    """Return the latest version of each row in a table with a primary key."""
    return table.with_rows(latest(table.rows, table.spec.key, table.spec.version))


def drop_superseded(table: Table) -> Table:
    """Drop rows that have a newer version for the same key. Ties are left for a later merge.

    As in a merge, each task prunes its own rows before the shuffle.
    """
    version_desc = [column(name).desc_nulls_last() for name in table.spec.version]
    window = Window.partitionBy(*map(column, table.spec.key)).orderBy(*version_desc)
    ranked_df = table.rows.withColumn(_POSITION, F.rank().over(window))
    return table.with_rows(ranked_df.where(f"{_POSITION} = 1").drop(_POSITION))


def upsert(
    stored_df: DataFrame,
    batch_df: DataFrame,
    key: Sequence[str],
    version: Sequence[str] = (),
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Upsert a batch into the stored rows, or append it if there is no key.

    A batch row overwrites every column in the batch, even with nulls, unless the stored row has a
    higher `version`. Columns missing from the batch keep their stored values. `order_by` breaks
    ties between batch rows with the same key and version.
    """
    if not key:
        return union_all([stored_df, batch_df])
    combined_df = union_all(
        [
            _with_is_new_flag(stored_df, is_new=False),
            _with_is_new_flag(batch_df, is_new=True),
        ]
    )
    output_columns = [name for name in combined_df.columns if name != _IS_NEW]
    update_columns = [name for name in batch_df.columns if name not in key]
    stored_only_columns = [
        name for name in stored_df.columns if name not in batch_df.columns
    ]
    column_groups = [
        (
            update_columns,
            [*map(quote, version), _IS_NEW, *_build_rank_exprs(batch_df, order_by)],
        ),
        (stored_only_columns, [f"NOT {_IS_NEW}"]),
    ]
    return _select_top_ranked(combined_df, key, column_groups, output_columns)


def mark_not_deleted(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", f"false AS {DELETED}")


def upsert_with_tombstones(
    stored_df: DataFrame,
    batch_df: DataFrame,
    key: Sequence[str],
    version: Sequence[str] = (),
    order_by: Sequence[str] = (),
    cutoffs_df: DataFrame | None = None,
) -> DataFrame:
    """Upsert a batch into stored rows and tombstones, then flag stale rows as `_deleted`.

    `cutoffs_df` determines which rows are stale. Only a higher version replaces a tombstone, so
    the result does not depend on batch order.
    """
    rank_columns = [*version, DELETED] if version else []
    merged_df = upsert(
        stored_df, mark_not_deleted(batch_df), key, rank_columns, order_by
    )
    if cutoffs_df is None:
        return merged_df
    flagged_df = mark_stale(merged_df, cutoffs_df, "_is_stale")
    return flagged_df.withColumn(DELETED, F.expr(f"{DELETED} OR _is_stale")).drop(
        "_is_stale"
    )


def filter_newer_rows(
    batch_df: DataFrame,
    stored_df: DataFrame,
    key: Sequence[str],
    version: Sequence[str],
) -> DataFrame:
    """Return batch rows that have a new key or a higher version than the stored row."""
    version_expr = f"struct({', '.join(map(quote, version))})"
    stored_versions_df = stored_df.selectExpr(
        *map(quote, key), f"{version_expr} AS _stored_version"
    )
    return (
        batch_df.join(stored_versions_df, list(key), "left")
        .where(f"_stored_version IS NULL OR {version_expr} > _stored_version")
        .selectExpr(*map(quote, batch_df.columns))
    )


def classify_merge_actions(
    stored_df: DataFrame, batch_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the merge action for each key: `inserted`, `updated` or `kept`."""
    quoted_keys = [quote(name) for name in key]
    key_dfs = [
        _with_is_new_flag(stored_df.select(quoted_keys), is_new=False),
        _with_is_new_flag(batch_df.select(quoted_keys), is_new=True),
    ]
    action = (
        F.when(F.every(_IS_NEW), "inserted")
        .when(F.some(_IS_NEW), "updated")
        .otherwise("kept")
    )
    return union_all(key_dfs).groupBy(quoted_keys).agg(action.alias("action"))


def _with_is_new_flag(df: DataFrame, is_new: bool) -> DataFrame:
    return df.selectExpr("*", f"{is_new} AS {_IS_NEW}")


def _build_rank_exprs(df: DataFrame, order_by: Sequence[str]) -> list[str]:
    hash_inputs = [
        f"string({quote(name)})" if "map<" in dtype else quote(name)
        for name, dtype in df.dtypes
    ]
    return [*map(quote, order_by), f"xxhash64({', '.join(hash_inputs)})"]


def _select_top_ranked(
    df: DataFrame,
    key: Sequence[str],
    column_groups: Sequence[tuple[Sequence[str], Sequence[str]]],
    output_columns: Sequence[str],
) -> DataFrame:
    """For each key, select each column group from the row that ranks highest for that group."""
    agg_exprs: list[Column] = []
    select_exprs = {name: quote(name) for name in key}
    for index, (names, rank_exprs) in enumerate(column_groups):
        if names:
            fields = ", ".join(map(quote, names))
            agg_exprs.append(
                F.expr(
                    f"max_by(struct({fields}), struct({', '.join(rank_exprs)})) _{index}"
                )
            )
            select_exprs |= {name: f"_{index}.{quote(name)}" for name in names}
    quoted_keys = [quote(name) for name in key]
    deduplicated_df = (
        df.groupBy(quoted_keys).agg(*agg_exprs)
        if agg_exprs
        else df.select(quoted_keys).distinct()
    )
    return deduplicated_df.selectExpr(*(select_exprs[name] for name in output_columns))
