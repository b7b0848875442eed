"""Jobs that migrate stored tables to a new schema between two loads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from instep.frames import create_metadata_df
from instep.jobs.datasets import INSTANCES, Landed, open_warehouse, split_loads
from instep.model import Table
from instep.operators.lineage import SyncRun, stamp
from instep.operators.merge import get_latest_rows
from instep.session import map_concurrently


def migrate_safe(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sync instances across a schema change that removes `note` and adds `cpu_count`.

    The migration neither rewrites nor loses data: the removed column keeps its values,
    and the added column is null until a row is reloaded.
    """
    warehouse = open_warehouse(spark, output_dir)
    common_columns = ["arn", "seq", "region", "state_name"]
    first_load, second_load = _loads(
        spark, data_dir, [*common_columns, "note"], [*common_columns, "cpu_count"]
    )
    warehouse.upsert(first_load)
    warehouse.migrate([second_load.spec])
    warehouse.upsert(second_load)
    return warehouse.read(second_load.name).select(*common_columns, "note", "cpu_count")


def migrate_forced(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Force-migrate two tables: both gain a column, and `rekeyed` also changes its primary key.

    Only `rekeyed`, whose change is unsafe, is recreated and loses its rows; `widened` keeps them.
    The action taken for each table is logged in `migrations`.
    """
    warehouse = open_warehouse(spark, output_dir)
    old_columns = ["arn", "seq", "account_id", "state_name"]
    new_columns = [*old_columns, "cpu_count"]
    first_load, second_load = _loads(spark, data_dir, old_columns, new_columns)
    new_keys = {"rekeyed": ["arn", "account_id"], "widened": ["arn"]}
    map_concurrently(
        spark, warehouse.upsert, [first_load.declare(name=name) for name in new_keys]
    )

    changed_tables = [
        second_load.declare(name=name, key=key) for name, key in new_keys.items()
    ]
    actions = warehouse.migrate([table.spec for table in changed_tables], forced=True)
    actions_df = create_metadata_df(
        spark, actions.items(), "table_name string, action string"
    )
    migration_log = stamp(Table.of("migrations", actions_df), SyncRun("upgrade"))
    map_concurrently(spark, warehouse.upsert, [*changed_tables, migration_log])
    return warehouse.read_all(list(new_keys), new_columns).select(
        "table_name", *new_columns
    )


def _loads(
    spark: SparkSession, data_dir: str, *columns_per_load: Sequence[str]
) -> list[Table]:
    """Return two deduplicated loads with the given columns. Upserts are last-write-wins."""
    instances = Landed(spark, data_dir).table(INSTANCES).where("arn IS NOT NULL")
    return [
        get_latest_rows(load.select(*column_names)).declare(
            name="instances", version=[]
        )
        for load, column_names in zip(
            split_loads(instances), columns_per_load, strict=True
        )
    ]
