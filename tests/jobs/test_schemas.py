"""Test catalog jobs against pure Python, and check the actions that migration jobs log."""

from collections import Counter, defaultdict
from itertools import pairwise

from instep.jobs import schemas
from instep.model import ColumnSpec, TableSpec
from instep.operators.migration import plan_migration
from tests.plain import upper
from tests.support import assert_same_rows, landed


def iter_release_upgrades(data_dir):
    """Yield (connector, release number, previous release's tables or None, current tables)."""
    releases = defaultdict(lambda: defaultdict(dict))
    for row in landed(data_dir, "table_catalog"):
        releases[row["connector"]][row["release_no"]][row["table_name"]] = row
    for connector, tables in releases.items():
        for previous_no, release_no in pairwise([None, *sorted(tables)]):
            yield connector, release_no, tables.get(previous_no), tables[release_no]


def get_columns_by_name(table):
    return {column["name"]: column for column in table["column_specs"]}


def get_primary_key(table):
    key_columns = [
        (c["pk_position"], c["name"]) for c in table["column_specs"] if c["pk_position"]
    ]
    return [name for _, name in sorted(key_columns)]


def test_migrate_plan_job_matches_plan_migration_operator(spark, data_dir):
    def build_table_spec(table):
        # Stored tables require at least one column and case-insensitively unique column names.
        def encode_name(name):
            return name if name == "_row_id" else name.encode().hex()

        columns = [
            ColumnSpec(
                encode_name(c["name"]), c["data_type"], c["not_null"], c["is_unique"]
            )
            for c in table["column_specs"]
        ]
        return TableSpec(
            "t", [ColumnSpec("_"), *columns], map(encode_name, get_primary_key(table))
        )

    expected = []
    for connector, release_no, old_tables, tables in iter_release_upgrades(data_dir):
        plans = []
        for name, new in tables.items():
            old = (old_tables or {}).get(name)
            old_columns = set(get_columns_by_name(old or new))
            new_columns = set(get_columns_by_name(new))
            action = plan_migration(
                old and build_table_spec(old), build_table_spec(new)
            ).action
            plans.append(
                (
                    name,
                    action.value,
                    len(new_columns - old_columns),
                    len(old_columns - new_columns),
                )
            )
        blocked = any(action == "recreate" for _, action, _, _ in plans)
        expected += [(connector, release_no, *plan, blocked) for plan in plans]

    assert_same_rows(schemas.migrate_plan(spark, data_dir), expected)


def diff_table_schemas(old, new):
    if old["table_name"] != new["table_name"]:
        yield "", "table_renamed", None, None, True
    if get_primary_key(old) != get_primary_key(new) and set(
        get_primary_key(old)
    ) == set(get_primary_key(new)):
        yield "", "key_order_changed", None, None, True
    if key_moved := get_primary_key(new) == ["_row_id"] and get_primary_key(
        old
    ) not in ([], ["_row_id"]):
        yield "", "key_moved_to_row_id", None, None, True
    old_columns = get_columns_by_name(old)
    new_columns = get_columns_by_name(new)
    for name in old_columns | new_columns:
        types = old_columns.get(name, {}).get("data_type"), new_columns.get(
            name, {}
        ).get("data_type")
        if name not in old_columns:
            yield name, "column_added", *types, name in get_primary_key(new)
        elif name not in new_columns:
            yield name, "column_removed", *types, True
        elif types[0] != types[1]:
            yield name, "type_changed", *types, True
        else:
            if (name in get_primary_key(old)) != (
                name in get_primary_key(new)
            ) and not key_moved:
                yield name, "key_changed", *types, True
            if old_columns[name]["is_cursor"] != new_columns[name]["is_cursor"]:
                yield name, "cursor_changed", *types, True


def test_schema_drift(spark, data_dir):
    expected = []
    for connector, release_no, old_tables, tables in iter_release_upgrades(data_dir):
        if old_tables is None:
            continue
        unmatched, changes = set(old_tables), []
        for name, new in tables.items():
            if old := old_tables.get(new["renamed_from"]) or old_tables.get(name):
                unmatched.discard(old["table_name"])
                changes += [(name, *change) for change in diff_table_schemas(old, new)]
            else:
                changes.append((name, "", "table_added", None, None, False))
        changes += [(name, "", "table_removed", None, None, True) for name in unmatched]
        expected += [(connector, release_no, *change) for change in changes]

    assert_same_rows(schemas.schema_drift(spark, data_dir), expected)


def test_conform_names(spark, data_dir):
    def truncate(name):
        return name if len(name.encode()) <= 63 else truncate(name[:-1])

    expected = []
    for table in landed(data_dir, "table_catalog"):
        normalized = {
            c: (truncate(c), truncate(c.lstrip("_")), upper(c))
            for c in get_columns_by_name(table)
        }
        counts = Counter(
            variant
            for variants in normalized.values()
            for variant in enumerate(variants)
        )
        table_key = table["connector"], table["release_no"], table["table_name"]
        for name, variants in normalized.items():
            expected.append(
                (
                    *table_key,
                    name,
                    *variants,
                    *(counts[v] > 1 for v in enumerate(variants)),
                )
            )

    assert_same_rows(schemas.conform_names(spark, data_dir), expected)


def test_forced_migration_logs_action_per_table(spark, built_dir, warehouse):
    schemas.migrate_forced(spark, built_dir, warehouse.folder.uri)

    migrations_df = warehouse.read("migrations").select("table_name", "action")
    assert_same_rows(migrations_df, [("rekeyed", "recreate"), ("widened", "alter")])
