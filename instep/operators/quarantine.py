"""Quarantine invalid rows with a reject reason instead of failing the load or dropping them."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from instep.frames import column, with_columns_evaluated_once, route
from instep.model import ColumnSpec, Table, TableSpec
from instep.operators.lineage import with_content_id

REJECT_REASON = "_reason"
REJECT_ID = "_reject_id"


def missing(column_names: Iterable[str]) -> dict[str, Column]:
    """Build checks that reject rows with a null in any of the given columns."""
    return {f"no {name}": column(name).isNull() for name in column_names}


def get_first_failure_reason(checks: Mapping[str, Column]) -> Column:
    """Return the reason for the first failure condition a row matches, or null if it is valid."""
    reasons = [F.when(condition, reason) for reason, condition in checks.items()]
    return F.coalesce(*reasons, F.lit(None).cast("string"))


def split_rejects(table: Table, checks: Mapping[str, Column]) -> tuple[Table, Table]:
    """Split a table into its valid rows and a `<name>_quarantine` table of rejected rows.

    Each output scans the input separately. Null checks are pushed down, so the quarantine scan
    skips most of the data. For expensive checks, use `split_rejects_materialized`.
    """
    is_invalid = F.lit(False)
    for check in checks.values():
        is_invalid |= check
    rejected_table = table.where(is_invalid).with_column(
        ColumnSpec(REJECT_REASON), get_first_failure_reason(checks)
    )
    return table.where(~is_invalid), build_quarantine_table(rejected_table)


def split_rejects_materialized(
    table: Table, checks: Mapping[str, Column]
) -> tuple[Table, Table]:
    """Like `split_rejects`, but validate eagerly in one pass and materialize both outputs."""
    flagged_df = with_columns_evaluated_once(
        table.rows, **{REJECT_REASON: get_first_failure_reason(checks)}
    )
    routed_dfs, rejected_df, _ = route(
        flagged_df, F.when(F.isnull(REJECT_REASON), "good"), ["good"]
    )
    rejected_table = table.with_rows(rejected_df).declare(
        columns=[*table.spec.columns, ColumnSpec(REJECT_REASON)]
    )
    return table.with_rows(
        routed_dfs["good"].drop(REJECT_REASON)
    ), build_quarantine_table(rejected_table)


def build_quarantine_table(rejected_table: Table) -> Table:
    """Build a quarantine table keyed by content hash, so reloads do not create duplicates."""
    columns = [ColumnSpec(c.name, c.data_type) for c in rejected_table.spec.columns]
    name = f"{rejected_table.name}_quarantine"
    sensitive = rejected_table.spec.sensitive
    spec = TableSpec(name, columns, key=rejected_table.spec.names, sensitive=sensitive)
    return with_content_id(Table(spec, rejected_table.rows), REJECT_ID).declare(
        key=[REJECT_ID]
    )
