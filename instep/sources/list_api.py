"""Extract tables from paginated list APIs, with one list per client or parent row."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import groupby
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from instep.frames import column, join_lookup, create_metadata_df, stage, union_all
from instep.functions import json_values
from instep.model import (
    ROW_ID,
    SOURCE_NAME,
    SYNC_TIME,
    ColumnSpec,
    Table,
    TableSpec,
    get_ancestors,
)
from instep.operators.children import join_children_to_parents
from instep.operators.lineage import SyncRun, stamp, with_content_id
from instep.operators.merge import latest
from instep.operators.quarantine import REJECT_REASON, build_quarantine_table
from instep.operators.records import project_columns
from instep.sources.pages import (
    LIST_KEY,
    PAGE_KEY,
    PaginationConfig,
    summarize_list_outcomes,
    extract_list_records,
    parse_pages,
    traverse_pages,
)
from instep.sources.source import ExtractResult

# Takes the requested lists as `endpoint` and `scope_id` rows and returns at least their pages.
PageFetcher = Callable[[DataFrame, Mapping[str, PaginationConfig]], DataFrame]


def make_replay_page_fetcher(pages: DataFrame) -> PageFetcher:
    """Create a fetcher that replays recorded pages, pushing the endpoint filter down to the scan."""
    return lambda _, paging: pages.where(F.col("endpoint").isin(*paging))


@dataclass(frozen=True)
class Endpoint:
    """A list endpoint and the table it populates.

    Attributes:
        spec: the table spec, named after the endpoint, with the columns to read from each record.
            Its key is the single column that identifies a record within a list.
        scope: the column holding the id that each list is requested for. For a root table it is
            an added column with the client id; for a child table it is a column of the parent.
    """

    spec: TableSpec
    scope: str
    paging: PaginationConfig = PaginationConfig()

    @property
    def scoped_spec(self) -> TableSpec:
        """The table spec with the scope column prepended to its columns and its key."""
        columns = [ColumnSpec(self.scope), *self.spec.columns]
        key = [self.scope, *self.spec.key]
        return replace(self.spec, columns=columns, key=key, scope=[self.scope])


@dataclass(frozen=True)
class ListApiSource:
    """Source that reads each root endpoint once per client, followed by its child endpoints.

    If a page fails, the list keeps its earlier pages and is reported in `list_errors`; other lists
    are unaffected. Rows become stale only in lists that were read completely. Rows from lists that
    no longer exist become stale only if no list failed for their table or any of its ancestors.
    Records without an id go to `records_quarantine`.

    Attributes:
        clients: a single-column DataFrame of client ids, such as accounts or merchants.
    """

    fetch: PageFetcher
    endpoints: Sequence[Endpoint]
    clients: DataFrame
    run: SyncRun

    @cached_property
    def specs(self) -> list[TableSpec]:
        tables: dict[str, Table] = {}
        for endpoint in sorted(self.endpoints, key=self._depth):
            empty_table = Table.empty(self.clients.sparkSession, endpoint.scoped_spec)
            tables[empty_table.name] = self._with_lineage(endpoint, empty_table, tables)
        return [table.spec for table in tables.values()]

    def extract(self, names: Sequence[str]) -> ExtractResult:
        dependencies = {name: self._line(name) for name in names}
        required_endpoints = [
            e
            for e in self.endpoints
            if any(e.spec.name in deps for deps in dependencies.values())
        ]
        tables: dict[str, Table] = {}
        outcome_dfs, rejected_dfs = [], []
        for _, group in groupby(
            sorted(required_endpoints, key=self._depth), self._depth
        ):
            level_endpoints = list(group)
            records_df, outcomes_df = self._read_lists(level_endpoints, tables)
            outcome_dfs.append(outcomes_df)
            for endpoint in level_endpoints:
                decoded, rejected = _decode(endpoint, records_df)
                tables[decoded.name] = self._with_lineage(endpoint, decoded, tables)
                rejected_dfs.append(rejected)

        outcomes_df = union_all(outcome_dfs)
        is_complete = F.col("ending") == "complete"
        failed_lists = Table.of(
            "list_errors", outcomes_df.where(~is_complete), sensitive=["scope_id"]
        )
        errors = stamp(failed_lists, self.run)
        rejected = Table.of(
            "records", union_all(rejected_dfs), sensitive=["scope_id", "record"]
        )
        quarantine = build_quarantine_table(stamp(rejected, self.run))
        completed_lists_df = outcomes_df.where(
            is_complete & F.col("endpoint").isin(*names)
        ).select(F.lit(self.run.source_name), F.lit(self.run.sync_time), *LIST_KEY)
        completed_lists_df = completed_lists_df.toDF(
            SOURCE_NAME, SYNC_TIME, "table_name", "scope"
        )
        key_columns = [name for table in tables.values() for name in table.spec.key]
        return ExtractResult(
            tables=[tables[name] for name in names],
            completed=union_all(
                [self._whole_tables(dependencies, errors.rows), completed_lists_df]
            ),
            reports=[
                errors.declare(key=[SOURCE_NAME, SYNC_TIME, *LIST_KEY]),
                quarantine,
            ],
            never_null=frozenset([SOURCE_NAME, SYNC_TIME, ROW_ID, *key_columns]),
            is_staged=True,
        )

    def only_clients(self, predicate: Callable[[Column], Column]) -> Self:
        return replace(self, clients=self.clients.where(predicate(self.clients[0])))

    def _read_lists(
        self, endpoints: Sequence[Endpoint], parents: Mapping[str, Table]
    ) -> tuple[DataFrame, DataFrame]:
        """Read all lists for the given endpoints in one batch and return their records and outcomes."""

        def build_list_keys(endpoint: Endpoint) -> DataFrame:
            name = endpoint.spec.name
            parent = endpoint.spec.parent
            scopes_df = (
                parents[parent].rows.select(column(endpoint.scope))
                if parent
                else self.clients
            )
            return (
                scopes_df.toDF("scope_id").dropna().withColumn("endpoint", F.lit(name))
            )

        paging = {endpoint.spec.name: endpoint.paging for endpoint in endpoints}
        lists_df = union_all(map(build_list_keys, endpoints)).distinct()
        pages_df = join_lookup(
            self.fetch(lists_df, paging), lists_df, LIST_KEY, "left_semi"
        )
        parsed_df = stage(parse_pages(pages_df, paging))
        traversed_df = traverse_pages(parsed_df)
        outcomes_df = (
            lists_df.join(summarize_list_outcomes(traversed_df), LIST_KEY, "left")
            .fillna({"ending": "absent", "pages": 0})
            .select(*LIST_KEY, "ending", "pages")
        )
        records_df = extract_list_records(parsed_df, traversed_df).hint("rebalance")
        return (
            stage(
                records_df.withColumn("members", json_values.members(F.col("record")))
            ),
            outcomes_df,
        )

    def _with_lineage(
        self, endpoint: Endpoint, table: Table, parents: Mapping[str, Table]
    ) -> Table:
        if endpoint.spec.parent:
            table = join_children_to_parents(
                parents[endpoint.spec.parent], table, endpoint.scope
            )
        return stamp(with_content_id(table), self.run)

    def _whole_tables(
        self, dependencies: Mapping[str, list[str]], errors_df: DataFrame
    ) -> DataFrame:
        """Return the tables with no failed lists in their own endpoint or any ancestor endpoint."""
        pairs = [
            (name, endpoint) for name, deps in dependencies.items() for endpoint in deps
        ]
        dependencies_df = create_metadata_df(
            errors_df.sparkSession, pairs, "table_name string, endpoint string"
        )
        failed_tables_df = dependencies_df.join(
            errors_df.select("endpoint").distinct(), "endpoint"
        )
        return self.run.covering(errors_df.sparkSession, dependencies).join(
            failed_tables_df, "table_name", "left_anti"
        )

    def _line(self, name: str) -> list[str]:
        return [
            name,
            *(
                spec.name
                for spec in get_ancestors(name, (e.spec for e in self.endpoints))
            ),
        ]

    def _depth(self, endpoint: Endpoint) -> int:
        return len(self._line(endpoint.spec.name))


def _decode(endpoint: Endpoint, records_df: DataFrame) -> tuple[Table, DataFrame]:
    """Decode an endpoint's records, keeping the last per list and id and rejecting null ids."""
    spec = endpoint.scoped_spec
    record = F.col("members")
    endpoint_df = records_df.where(F.col("endpoint") == spec.name)
    (record_id,) = project_columns(record, [spec[name] for name in endpoint.spec.key])
    order_columns = [
        F.col("position").alias("_position"),
        F.col("place").alias("_place"),
    ]
    typed_df = endpoint_df.where(record_id.isNotNull()).select(
        F.col("scope_id").alias(endpoint.scope),
        *project_columns(record, endpoint.spec.columns),
        *order_columns
    )
    deduplicated_df = latest(typed_df, spec.key, ["_position", "_place"]).drop(
        "_position", "_place"
    )
    record_json = F.coalesce(json_values.compact(F.col("record")), F.lit("null")).alias(
        "record"
    )
    rejected_df = endpoint_df.where(record_id.isNull()).select(
        *PAGE_KEY, "place", record_json
    )
    return Table(spec, deduplicated_df), rejected_df.withColumn(
        REJECT_REASON, F.lit("no id")
    )
