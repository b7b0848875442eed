"""Delete rows by predicate, optionally cascading to their descendants."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from instep.frames import checkpoint, column, create_metadata_df, stage, union_all
from instep.model import PARENT_ID, ROW_ID, Table, TableSpec, get_ancestors


@dataclass(frozen=True)
class PredicateGroup:
    """A group of (column, value) equality predicates, combined with AND or OR."""

    terms: tuple[tuple[str, Any], ...]
    needs_all: bool


def all_of(*terms: tuple[str, Any]) -> PredicateGroup:
    return PredicateGroup(terms, needs_all=True)


def any_of(*terms: tuple[str, Any]) -> PredicateGroup:
    return PredicateGroup(terms, needs_all=False)


def matches(
    groups: Sequence[PredicateGroup], get_column: Callable[[str], Column] = column
) -> Column:
    """Return whether a row satisfies all groups. Nulls never match; an empty list always does."""
    conditions = [
        reduce(
            and_ if group.needs_all else or_,
            (get_column(c) == F.lit(v) for c, v in group.terms),
        )
        for group in groups
        if group.terms
    ]
    return reduce(and_, conditions, F.lit(True)).eqNullSafe(True)


def delete_records(table: Table, groups: Sequence[PredicateGroup]) -> Table:
    """Delete the rows that satisfy all groups."""
    table.spec.require(*(name for group in groups for name, _ in group.terms))
    return table.where(~matches(groups))


def compute_cascade_depths(
    links_df: DataFrame, requested_df: DataFrame, specs: Sequence[TableSpec]
) -> DataFrame:
    """Find the requested rows and all their descendants, with one join per hierarchy level.

    Args:
        links_df: `table_name`, `row_id` and `parent_id` of every row. Scanned once per level.
        requested_df: `table_name` and `row_id` of the rows to delete.

    Returns:
        `table_name`, `row_id` and `depth`, the distance to the nearest requested row.
    """
    relations = [(spec.parent, spec.name) for spec in specs if spec.parent]
    hierarchy_df = create_metadata_df(
        links_df.sparkSession, relations, "table_name string, child_table string"
    )
    children_df = links_df.where(
        F.col("table_name").isin([child for _, child in relations])
    )
    max_depth = max(
        (
            sum(1 for s in (spec, *get_ancestors(spec.name, specs)) if s.parent)
            for spec in specs
        ),
        default=0,
    )

    level_dfs = [checkpoint(requested_df.select("table_name", "row_id"))]
    for _ in range(max_depth):
        parents_df = level_dfs[-1].join(hierarchy_df, "table_name")
        parent_keys_df = parents_df.selectExpr(
            "child_table AS table_name", "row_id AS parent_id"
        )
        orphaned_df = children_df.join(
            parent_keys_df, ["table_name", "parent_id"], "left_semi"
        )
        level_dfs.append(orphaned_df.select("table_name", "row_id"))
    return (
        union_all(
            df.withColumn("depth", F.lit(depth)) for depth, df in enumerate(level_dfs)
        )
        .groupBy("table_name", "row_id")
        .agg(F.min("depth").alias("depth"))
    )


def cascade_delete(
    tables: Sequence[Table], predicates: Mapping[str, Sequence[PredicateGroup]]
) -> tuple[list[Table], DataFrame]:
    """Delete the rows matching each table's predicates, and cascade to descendants by parent id.

    Returns the filtered tables and the `deleted_rows` count per `table_name`.
    """
    tables_by_name = {table.name: table for table in tables}
    matched = (
        tables_by_name[name].where(matches(groups))
        for name, groups in predicates.items()
    )
    deleted_df = stage(find_cascade_deletes(tables, union_all(map(_links, matched))))

    def apply_deletes(table: Table) -> Table:
        ids_df = deleted_df.where(F.col("table_name") == table.name).selectExpr(
            "row_id AS _gone"
        )
        return table.with_rows(
            table.rows.join(ids_df, F.col(ROW_ID) == F.col("_gone"), "left_anti")
        )

    counts_df = deleted_df.groupBy("table_name").agg(F.count("*").alias("deleted_rows"))
    return [apply_deletes(table) for table in tables], counts_df


def find_cascade_deletes(tables: Sequence[Table], requested_df: DataFrame) -> DataFrame:
    """Run `compute_cascade_depths` on typed tables for the given `table_name` and `row_id` rows."""
    return compute_cascade_depths(
        union_all(map(_links, tables)), requested_df, [t.spec for t in tables]
    )


def _links(table: Table) -> DataFrame:
    parent_id = (
        F.col(PARENT_ID) if PARENT_ID in table.spec else F.lit(None).cast("string")
    )
    links_df = table.rows.select(F.lit(table.name), ROW_ID, parent_id)
    return links_df.toDF("table_name", "row_id", "parent_id")
