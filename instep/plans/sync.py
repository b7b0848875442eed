"""Sync tables from one or more sources to one or more destinations.

    select tables -> validate steps and schemas -> extract -> transform -> append or upsert
    -> delete stale rows -> apply the source's deletes -> summarize -> save cursors

Each destination table is merged and has its stale rows deleted in a single write. Tables are
written concurrently.
"""

import uuid
from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from instep.frames import checkpoint, column, stage, union_all
from instep.model import (
    SOURCE_NAME,
    SYNC_TIME,
    ColumnSpec,
    Table,
    TableSpec,
    get_incremental_table_names,
)
from instep.operators.masking import DEFAULT_MASK
from instep.operators.merge import drop_superseded
from instep.operators.migration import MigrationAction
from instep.operators.quarantine import missing, split_rejects
from instep.operators.retention import get_latest_syncs
from instep.plans.destination import Destination
from instep.plans.record_deletes import apply_record_deletes
from instep.plans.selection import ALL_TABLES, Selection
from instep.plans.summary import build_destination_summaries
from instep.session import map_concurrently, run_concurrently
from instep.sinks.store import KeyedStore
from instep.sources.source import ExtractResult, Source


def _build_progress_spec(name: str, *key_columns: str) -> TableSpec:
    columns = [
        *map(ColumnSpec, [SOURCE_NAME, *key_columns]),
        ColumnSpec(SYNC_TIME, "timestamp"),
    ]
    return TableSpec(
        name, columns, key=[SOURCE_NAME, *key_columns], version=[SYNC_TIME]
    )


# Each destination tracks a high-water mark per source, so that a late or replayed older run
# cannot reinsert rows that are missing from a newer run.
COMPLETED_SYNCS_SPEC = _build_progress_spec("completed_syncs", "table_name")
COMPLETED_LISTS_SPEC = _build_progress_spec("completed_lists", "table_name", "scope")


def plan_tables(
    spark: SparkSession,
    sources: Sequence[Source],
    destination: Destination,
    selection: Selection = ALL_TABLES,
) -> list[TableSpec]:
    """Return the specs that a sync would write, inferred by applying its steps to empty tables."""

    def transform_empty_table(spec: TableSpec) -> Table:
        return destination.shape(Table.empty(spark, spec), sync_id="")

    specs = [spec for source in sources for spec in selection.pick(source.specs)]
    planned_specs = [
        table.spec
        for table in _union_tables_by_name(
            map_concurrently(spark, transform_empty_table, specs)
        )
    ]
    for spec in planned_specs:
        spec.require(*destination.required(spec))
    return planned_specs


def migrate(
    spark: SparkSession,
    sources: Sequence[Source],
    destination: Destination,
    selection: Selection = ALL_TABLES,
) -> dict[str, MigrationAction]:
    """Migrate a destination's schemas without reading or loading any rows."""
    return destination.prepare(plan_tables(spark, sources, destination, selection))


def sync(
    spark: SparkSession,
    sources: Sequence[Source],
    destinations: Sequence[Destination],
    selection: Selection = ALL_TABLES,
    sync_id: str | None = None,
) -> list[str]:
    """Read each source once, load every destination, and return the names of the tables written.

    Steps and schemas are validated for all destinations before any source is read. In the keyed
    write modes, an interrupted sync is safe to rerun.
    """
    plans = [
        plan_tables(spark, sources, destination, selection)
        for destination in destinations
    ]
    for destination, specs in zip(destinations, plans, strict=True):
        destination.prepare(specs)

    extracts = [
        s.extract([spec.name for spec in selection.pick(s.specs)]) for s in sources
    ]
    if len(destinations) > 1:
        dedup_destinations = [
            destination for destination in destinations if destination.newest_only
        ]
        extracts = [
            _stage_extract(spark, extract, dedup_destinations) for extract in extracts
        ]
    never_stale = {
        name for source in sources for name in get_incremental_table_names(source.specs)
    }
    load_destination = partial(
        _load, spark, extracts, never_stale, sync_id or str(uuid.uuid4())
    )
    map_concurrently(spark, load_destination, destinations)
    run_concurrently(spark, *(extract.commit for extract in extracts if extract.commit))
    return sorted({spec.name for specs in plans for spec in specs})


def _stage_extract(
    spark: SparkSession,
    extract: ExtractResult,
    dedup_destinations: Sequence[Destination],
) -> ExtractResult:
    if extract.is_staged:
        return extract

    def stage_table(table: Table) -> tuple[Table, Table]:
        # The quarantine must include every invalid row, even superseded ones, so only
        # deduplicate early when the required columns are known to be non-null.
        is_validated = all(
            extract.never_null.issuperset(d.required(table.spec))
            for d in dedup_destinations
        )
        if (
            len(dedup_destinations) > 1
            and table.spec.key
            and table.spec.version
            and is_validated
        ):
            return _stage_for_merges(table, len(dedup_destinations))
        full_table = table.with_rows(stage(table.rows))
        return full_table, full_table

    staged_pairs = map_concurrently(spark, stage_table, extract.tables)
    tables = [full for full, _ in staged_pairs]
    deduped_tables = [deduped for _, deduped in staged_pairs]
    return replace(extract, tables=tables, newest=deduped_tables, is_staged=True)


def _stage_for_merges(table: Table, num_merges: int) -> tuple[Table, Table]:
    """Stage the full table, plus a deduplicated copy if that lowers the total cost of the merges.

    Dropping superseded rows costs one full scan, one write of the result and one read per merge.
    """
    key_columns, version_columns = (
        [*map(column, names)] for names in (table.spec.key, table.spec.version)
    )
    tie_count = F.count("*") - F.approx_count_distinct(
        F.xxhash64(*key_columns, *version_columns)
    )
    max_retained = F.approx_count_distinct(F.xxhash64(*key_columns)) + tie_count
    observation = Observation()
    observed_df = table.rows.observe(
        observation, F.count("*").alias("rows"), max_retained.alias("kept")
    )
    full_table = table.with_rows(stage(observed_df))

    row_count = observation.get["rows"]
    retained_count = observation.get["kept"]
    if row_count + (1 + num_merges) * retained_count >= num_merges * row_count:
        return full_table, full_table
    return full_table, full_table.with_rows(stage(drop_superseded(full_table).rows))


def _load(
    spark: SparkSession,
    extracts: Sequence[ExtractResult],
    never_stale: Collection[str],
    sync_id: str,
    destination: Destination,
) -> None:
    inputs = [
        e.newest if destination.newest_only and e.newest else e.tables for e in extracts
    ]
    transformed = [
        (t.name, destination.shape(t, sync_id))
        for source_tables in inputs
        for t in source_tables
    ]
    table_name_map = {name: table.name for name, table in transformed}
    tables, rejects = _quarantine_invalid_rows(
        _union_tables_by_name(table for _, table in transformed), extracts, destination
    )
    masked_by_table = {name: table.spec.concealed for name, table in transformed}
    reports = _union_tables_by_name(
        [
            *(_mask_report(r, masked_by_table) for e in extracts for r in e.reports),
            *rejects,
        ]
    )

    full_sync_specs = {
        name: table.spec for name, table in transformed if name not in never_stale
    }
    completed_df, progress_tables = _get_completed_syncs(
        extracts, full_sync_specs, destination
    )
    cutoffs = {spec.name: completed_df for spec in full_sync_specs.values()}

    def summarize() -> Table:
        summaries = build_destination_summaries(
            destination, extracts, table_name_map, sync_id
        )
        return summaries.with_rows(checkpoint(summaries.rows))

    summaries, *_ = run_concurrently(
        spark,
        lambda: destination.summary and summarize(),
        *(
            partial(destination.write, table, cutoffs.get(table.name))
            for table in tables
        ),
        *(partial(destination.write_report, report) for report in reports),
    )
    if isinstance(destination.store, KeyedStore):
        _delete(extracts, [table.spec for table in tables], table_name_map, destination)

    # Mark the runs as completed only after all rows have been written.
    progress_writes = [
        partial(destination.store.upsert, table) for table in progress_tables
    ]
    run_concurrently(
        spark,
        *progress_writes,
        lambda: summaries and destination.write_summaries(summaries),
    )


def _delete(
    extracts: Sequence[ExtractResult],
    specs: Sequence[TableSpec],
    table_name_map: Mapping[str, str],
    destination: Destination,
) -> None:
    specs = [replace(spec, parent=table_name_map.get(spec.parent)) for spec in specs]
    for extract in extracts:
        if extract.deletes is not None:
            deletes_df = _map_table_names(extract.deletes, table_name_map)
            cascade = destination.cascade_deletes
            apply_record_deletes(
                destination.store, specs, deletes_df, extract.undecoded, cascade
            )


def _mask_report(report: Table, masked_by_table: Mapping[str, bool]) -> Table:
    """Mask a report's raw records, except for those from tables that are stored unmasked."""
    if not any(masked_by_table.values()):
        return report
    is_unmasked = F.lit(False)
    if "table_name" in report.spec:
        is_unmasked = F.col("table_name").isin(
            [name for name in masked_by_table if not masked_by_table[name]]
        )
    masks = {
        name: DEFAULT_MASK.whole_column(report.spec[name])
        for name in report.spec.sensitive
    }
    return report.with_values(
        {
            name: F.when(is_unmasked, column(name)).otherwise(mask)
            for name, mask in masks.items()
        }
    )


def _quarantine_invalid_rows(
    tables: Sequence[Table], extracts: Sequence[ExtractResult], destination: Destination
) -> tuple[list[Table], list[Table]]:
    """Quarantine rows with a null in a key, sync metadata or other required column."""
    non_null_columns = frozenset.intersection(
        *(extract.never_null for extract in extracts)
    )
    valid_tables, rejects = [], []
    for table in tables:
        if columns_to_check := [
            name
            for name in destination.required(table.spec)
            if name not in non_null_columns
        ]:
            table, rejected = split_rejects(table, missing(columns_to_check))
            rejects.append(rejected)
        valid_tables.append(table)
    return valid_tables, rejects


def _union_tables_by_name(tables: Iterable[Table]) -> list[Table]:
    """Union tables that share a name, which can happen with multiple sources or after a rename."""
    tables_by_name = defaultdict(list)
    for table in tables:
        tables_by_name[table.name].append(table)

    def union_tables(parts: list[Table]) -> Table:
        columns = {
            column.name: column for part in parts for column in part.spec.columns
        }
        types_match = all(
            column.data_type == columns[column.name].data_type
            for part in parts
            for column in part.spec.columns
        )
        if not types_match or len({part.spec.key for part in parts}) > 1:
            raise ValueError(
                f"the tables named {parts[0].name} differ in their keys or types"
            )
        union_df = union_all(part.rows for part in parts)
        return Table(replace(parts[0].spec, columns=columns.values()), union_df)

    return [union_tables(parts) for parts in tables_by_name.values()]


def _get_completed_syncs(
    extracts: Sequence[ExtractResult],
    full_sync_specs: Mapping[str, TableSpec],
    destination: Destination,
) -> tuple[DataFrame | None, list[Table]]:
    """Find each source's latest completed sync per table and scope, for deleting stale rows.

    Returns the syncs as a DataFrame and as the progress tables to persist in the destination, or
    `(None, [])` if stale row deletion does not apply.
    """
    if not (destination.deletes_stale and full_sync_specs):
        return None, []
    table_name = F.col("table_name")
    is_scoped = F.isnotnull("scope")
    table_name_map = {name: spec.name for name, spec in full_sync_specs.items()}
    scoped_table_names = [spec.name for spec in full_sync_specs.values() if spec.scope]
    new_sync_dfs = [
        _map_table_names(
            extract.completed.where(table_name.isin(*table_name_map)), table_name_map
        )
        for extract in extracts
        if extract.completed is not None
    ]
    stored_sync_dfs = map(
        destination.store.stored_rows, [COMPLETED_SYNCS_SPEC, COMPLETED_LISTS_SPEC]
    )
    candidates_df = union_all([*stored_sync_dfs, *new_sync_dfs]).where(
        ~is_scoped | table_name.isin(scoped_table_names)
    )
    completed_df = stage(get_latest_syncs(candidates_df))

    progress_tables = [
        Table(COMPLETED_SYNCS_SPEC, completed_df.where(~is_scoped).drop("scope"))
    ]
    if scoped_table_names:
        progress_tables.append(
            Table(COMPLETED_LISTS_SPEC, completed_df.where(is_scoped))
        )
    return completed_df, progress_tables


def _map_table_names(df: DataFrame, table_name_map: Mapping[str, str]) -> DataFrame:
    """Replace each `table_name` value with the corresponding destination table name."""
    renames = {old: new for old, new in table_name_map.items() if old != new}
    return df.replace(renames, subset=["table_name"]) if renames else df
