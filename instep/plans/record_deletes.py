"""Apply a source's predicate deletes to the tables written by a sync."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from instep.frames import collect_metadata, stage
from instep.model import ROW_ID, SEQ, SYNC_TIME, Table, TableSpec
from instep.operators.delete_log import find_deleted_records
from instep.operators.deletes import find_cascade_deletes
from instep.operators.records import to_records
from instep.session import map_concurrently
from instep.sinks.store import KeyedStore


def apply_record_deletes(
    store: KeyedStore,
    specs: Sequence[TableSpec],
    deletes_df: DataFrame,
    undecoded: str | None = None,
    cascade: bool = False,
) -> None:
    """Delete stored rows that match a later delete, ordering by sync time and then by `seq`.

    Predicates are evaluated against the stored values, so after any masking. With `cascade`,
    descendant rows are also deleted. Only tables with rows to delete are written to.
    """
    target_specs = _named(specs, deletes_df)
    if not target_specs:
        return
    tables = {
        s.name: Table(s, store.stored_rows(s))
        for s in (specs if cascade else target_specs)
    }
    records_df = to_records([tables[spec.name] for spec in target_specs], undecoded)
    ordering_key = F.struct(SYNC_TIME, "seq")
    records_df, deletes_df = (
        df.withColumn("seq", ordering_key) for df in (records_df, deletes_df)
    )

    matched_df = find_deleted_records(records_df, deletes_df)
    if cascade:
        direct_deletes_df = records_df.join(matched_df, matched_df.columns, "left_semi")
        to_delete_df = find_cascade_deletes(list(tables.values()), direct_deletes_df)
        to_delete_df = stage(
            to_delete_df.selectExpr("table_name", f"row_id AS {ROW_ID}")
        )
    else:
        to_delete_df = stage(
            matched_df.selectExpr("table_name", f"seq.{SYNC_TIME}", f"seq.seq AS {SEQ}")
        )

    def delete_from_table(spec: TableSpec) -> None:
        table_deletes_df = to_delete_df.where(F.col("table_name") == spec.name)
        store.delete_rows(
            Table(spec, table_deletes_df).select(*to_delete_df.columns[1:])
        )

    map_concurrently(
        deletes_df.sparkSession, delete_from_table, _named(specs, to_delete_df)
    )


def _named(specs: Sequence[TableSpec], df: DataFrame) -> list[TableSpec]:
    table_names = set(
        map(tuple, collect_metadata(df.select("table_name").distinct(), "tables"))
    )
    return [spec for spec in specs if (spec.name,) in table_names]
