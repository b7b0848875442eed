"""Schema evolution and name collision reports over a catalog of connector releases.

A catalog has one row per `connector`, `release_no` and `table_name`, with the table's
`column_specs` and its previous name in `renamed_from`. Tables are matched with a join and their
columns are compared within the joined row, which avoids a column-level shuffle.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from instep.frames import checkpoint, with_columns_evaluated_once, join_lookup
from instep.model import ROW_ID
from instep.operators.conform import NameProfile
from instep.operators.migration import MigrationAction

_RELEASE_KEY = ["connector", "release_no"]
_TABLE_KEY = [*_RELEASE_KEY, "table_name"]


def plan_migrations(catalog: DataFrame) -> DataFrame:
    """Return the migration action each table needs when upgrading from the previous release.

    Applies the rules of `instep.operators.migration`. A release is blocked if any table must be
    recreated, because a safe migration refuses to run in that case.
    """
    paired = _with_column_pairs(
        catalog.join(_get_previous_release_tables(catalog), _TABLE_KEY, "left")
    )
    key_moved_to_row_id = _is_key_changed_to_row_id() & F.array_contains(
        "old_specs.name", ROW_ID
    )

    def is_unsafe(pair: Column) -> Column:
        old, new = pair["old"], pair["new"]
        present_spec = F.coalesce(old, new)
        is_exempt = key_moved_to_row_id & (_is_primary_key(old) | _is_primary_key(new))
        constraints_changed = (old["not_null"] != new["not_null"]) | (
            _is_primary_key(old) != _is_primary_key(new)
        )
        return F.when(
            old.isNull() | new.isNull(),
            present_spec["not_null"] | _is_primary_key(present_spec),
        ).otherwise(
            (old["data_type"] != new["data_type"]) | (constraints_changed & ~is_exempt)
        )

    def is_altered(pair: Column) -> Column:
        old, new = pair["old"], pair["new"]
        return old.isNull() | new.isNull() | (old["is_unique"] & ~new["is_unique"])

    def count_missing(side: str) -> Column:
        return F.coalesce(
            F.array_size(F.filter("pairs", lambda p: p[side].isNull())), F.lit(0)
        )

    action = (
        F.when(F.col("old_specs").isNull(), MigrationAction.CREATE.value)
        .when(F.exists("pairs", is_unsafe), MigrationAction.RECREATE.value)
        .when(
            key_moved_to_row_id | F.exists("pairs", is_altered),
            MigrationAction.ALTER.value,
        )
        .otherwise(MigrationAction.NONE.value)
    )
    counts = [
        count_missing("old").alias("added"),
        count_missing("new").alias("removed"),
    ]
    plans = checkpoint(paired.select(*_TABLE_KEY, action.alias("action"), *counts))
    releases = plans.groupBy(_RELEASE_KEY).agg(
        F.some(F.col("action") == MigrationAction.RECREATE.value).alias(
            "release_blocked"
        )
    )
    return join_lookup(plans, releases, _RELEASE_KEY, "inner")


def detect_schema_changes(catalog: DataFrame) -> DataFrame:
    """List the schema changes in each release, flagging those that can break downstream queries.

    Returns the table key columns, `column_name` (empty for table-level changes),
    `change`, `old_type`, `new_type` and `breaking`.
    """
    paired = _with_column_pairs(_join_previous_release(catalog))
    old_key = F.col("old_key")
    new_key = F.col("new_key")
    key_reordered = (old_key != new_key) & (
        F.sort_array(old_key) == F.sort_array(new_key)
    )
    table_changes = F.array(
        _build_change_struct(
            "table_added", F.col("old_specs").isNull(), breaking=F.lit(False)
        ),
        _build_change_struct("table_removed", F.col("column_specs").isNull()),
        _build_change_struct("table_renamed", F.col("table_name") != F.col("old_name")),
        _build_change_struct("key_order_changed", key_reordered),
        _build_change_struct("key_moved_to_row_id", _is_key_changed_to_row_id()),
    )

    def build_column_changes(pair: Column) -> Column:
        old, new = pair["old"], pair["new"]
        same_type = old["data_type"] == new["data_type"]
        key_changed = (
            _is_primary_key(old) != _is_primary_key(new)
        ) & ~_is_key_changed_to_row_id()
        return F.array(
            _build_change_struct(
                "column_added", old.isNull(), pair, breaking=_is_primary_key(new)
            ),
            _build_change_struct("column_removed", new.isNull(), pair),
            _build_change_struct("type_changed", ~same_type, pair),
            _build_change_struct("key_changed", same_type & key_changed, pair),
            _build_change_struct(
                "cursor_changed",
                same_type & (old["is_cursor"] != new["is_cursor"]),
                pair,
            ),
        )

    column_changes = F.coalesce(
        F.flatten(F.transform("pairs", build_column_changes)), F.array()
    )
    return paired.select(
        *_TABLE_KEY, F.inline(F.array_compact(F.concat(table_changes, column_changes)))
    )


def detect_name_collisions(
    catalog: DataFrame, profiles: Mapping[str, NameProfile]
) -> DataFrame:
    """Normalize column names with each sink's profile, and flag collisions within a table.

    Returns the table key columns, `column_name`, and `<label>_name` and `<label>_clash` per profile.
    """
    names = F.col("column_specs.name")
    normalized = {
        f"{label}_name": F.transform(names, p.fit_column)
        for label, p in profiles.items()
    }
    catalog = with_columns_evaluated_once(catalog, **normalized)
    catalog = with_columns_evaluated_once(
        catalog,
        **{f"repeated_{n}": _find_duplicate_names(F.col(n)) for n in normalized},
    )

    def flag_collisions(label: str) -> Column:
        duplicates = F.col(f"repeated_{label}_name")
        flags = F.transform(
            f"{label}_name", lambda name: F.array_contains(duplicates, name)
        )
        return flags.alias(f"{label}_clash")

    columns = F.arrays_zip(
        names.alias("column_name"), *normalized, *map(flag_collisions, profiles)
    )
    return catalog.select(*_TABLE_KEY, F.inline(columns))


def _find_duplicate_names(names: Column) -> Column:
    """Return the names that occur more than once, skipping the sort if all are distinct."""
    sorted_names = F.sort_array(names)
    next_names = F.slice(sorted_names, 2, F.size(names))
    duplicates = F.array_compact(
        F.zip_with(sorted_names, next_names, lambda a, b: F.when(a == b, a))
    )
    return F.when(
        F.size(F.array_distinct(names)) < F.size(names), duplicates
    ).otherwise(F.array())


def _pair_consecutive_releases(catalog: DataFrame) -> DataFrame:
    """Pair each release with its connector's previous one, windowing over one row per release."""
    release_window = Window.partitionBy("connector").orderBy("release_no")
    releases = catalog.select(_RELEASE_KEY).distinct()
    return releases.withColumn(
        "old_release", F.lag("release_no").over(release_window)
    ).dropna()


def _get_previous_release_tables(catalog: DataFrame) -> DataFrame:
    """Return the previous release's tables, keyed by the current release number."""
    old_tables = catalog.selectExpr(
        "connector",
        "release_no AS old_release",
        "table_name",
        "column_specs AS old_specs",
    )
    return old_tables.join(
        _pair_consecutive_releases(catalog), ["connector", "old_release"]
    ).drop("old_release")


def _join_previous_release(catalog: DataFrame) -> DataFrame:
    old_tables = _get_previous_release_tables(catalog).withColumnRenamed(
        "table_name", "old_name"
    )
    old_names = old_tables.selectExpr(
        *_RELEASE_KEY, "old_name AS renamed_from", "old_name"
    )
    new_tables = (
        catalog.join(_pair_consecutive_releases(catalog), _RELEASE_KEY, "left_semi")
        .withColumn("renamed_from", F.coalesce("renamed_from", "table_name"))
        .join(old_names, [*_RELEASE_KEY, "renamed_from"], "left")
        .withColumn("old_name", F.coalesce("old_name", "table_name"))
    )
    paired = new_tables.join(old_tables, [*_RELEASE_KEY, "old_name"], "full")
    return paired.withColumn("table_name", F.coalesce("table_name", "old_name"))


def _with_column_pairs(tables: DataFrame) -> DataFrame:
    """Add `old_key`, `new_key` and `pairs`, the old and new spec of each changed column."""

    def index_by_name(specs_col: str) -> Column:
        return F.map_from_arrays(f"{specs_col}.name", specs_col)

    def get_primary_key(specs_col: str) -> Column:
        key_specs = F.filter(specs_col, _is_primary_key)
        return F.array_sort(
            key_specs, lambda a, b: a["pk_position"] - b["pk_position"]
        )["name"]

    def pair_if_changed(_: Column, old: Column, new: Column) -> Column:
        return F.when(
            ~old.eqNullSafe(new), F.struct(old.alias("old"), new.alias("new"))
        )

    pairs = F.map_values(
        F.map_zip_with(
            index_by_name("old_specs"), index_by_name("column_specs"), pair_if_changed
        )
    )
    schema_diff = F.struct(
        F.array_compact(pairs).alias("pairs"),
        get_primary_key("old_specs").alias("old_key"),
        get_primary_key("column_specs").alias("new_key"),
    )
    return tables.select("*", F.inline(F.array(schema_diff)))


def _is_primary_key(spec: Column) -> Column:
    return spec["pk_position"].isNotNull()


def _is_key_changed_to_row_id() -> Column:
    row_id_key = F.lit([ROW_ID])
    had_other_key = (F.size("old_key") > 0) & (F.col("old_key") != row_id_key)
    return had_other_key & (F.col("new_key") == row_id_key)


def _build_change_struct(
    change_type: str,
    condition: Column,
    pair: Column | None = None,
    breaking: Column | None = None,
) -> Column:
    """Return a struct describing the change where `condition` is true, and null otherwise."""
    name = F.lit("")
    old_type = F.lit(None).cast("string")
    new_type = F.lit(None).cast("string")
    if pair is not None:
        name = F.coalesce(pair["new"]["name"], pair["old"]["name"])
        old_type = pair["old"]["data_type"]
        new_type = pair["new"]["data_type"]
    change_struct = F.struct(
        name.alias("column_name"),
        F.lit(change_type).alias("change"),
        old_type.alias("old_type"),
        new_type.alias("new_type"),
        (F.lit(True) if breaking is None else breaking).alias("breaking"),
    )
    return F.when(condition, change_struct)
