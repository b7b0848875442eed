"""Specs for the landing tables that jobs read, and helpers shared across jobs."""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from instep.frames import ensure_min_partitions
from instep.functions.times import utc
from instep.model import SOURCE_NAME, SYNC_TIME, ColumnSpec, Table, TableSpec
from instep.session import new_scratch_path
from instep.sinks.warehouse import Warehouse
from instep.sources.feed import read_specs
from instep.streaming.landing import read_landing

# Start time of the second load, for jobs that load a table in two batches.
SECOND_LOAD_START = utc(2024, 3, 1)

_COLUMN_SPECS_TYPE = (
    "list<struct<name:string,data_type:string,pk_position:int,"
    "not_null:boolean,is_unique:boolean,is_cursor:boolean>>"
)
_WHERE_GROUPS_TYPE = "list<struct<joiner:string,terms:array<struct<column_name:string,match_text:string>>>>"


def columns(**types: str) -> list[ColumnSpec]:
    """Build column specs from `name=type` pairs, preserving their order."""
    return [ColumnSpec(name, data_type) for name, data_type in types.items()]


RUNS = TableSpec(
    "sync_runs",
    columns(
        run_id="int64",
        sync_id="uuid",
        source_name="utf8",
        sync_time="timestamp",
        completed="bool",
        table_names="list<utf8>",
    ),
)
DECLARATIONS = TableSpec(
    "table_specs",
    columns(
        table_name="utf8",
        parent_table="utf8",
        is_incremental="bool",
        sensitive_columns="list<utf8>",
        column_specs=_COLUMN_SPECS_TYPE,
    ),
)
MESSAGES = TableSpec(
    "sync_messages",
    columns(
        seq="int64",
        received_at="timestamp",
        run_id="int64",
        kind="utf8",
        table_name="utf8",
        client_id="utf8",
        row_id="uuid",
        parent_id="uuid",
        payload="json",
        where_groups=_WHERE_GROUPS_TYPE,
        error_text="utf8",
    ),
)
METRICS = TableSpec(
    "sync_metrics",
    columns(
        seq="int64",
        run_id="int64",
        received_at="timestamp",
        table_name="utf8",
        client_id="utf8",
        metric_name="utf8",
        metric_value="int64",
    ),
)
INSTANCES = TableSpec(
    "instance_extracts",
    columns(
        seq="int64",
        received_at="timestamp",
        source_name="utf8",
        sync_time="timestamp",
        account_id="utf8",
        region="utf8",
        instance_id="utf8",
        arn="utf8",
        instance_type="utf8",
        state_name="utf8",
        launch_time="timestamp",
        cpu_count="int32",
        hourly_cost="float64",
        is_spot="bool",
        net_bytes="uint64_bits",
        boot_id="uuid",
        owner_email="utf8",
        user_data="binary",
        note="utf8",
        security_groups="list<utf8>",
        placement="struct<zone_name:string,tenancy:string,rack:int>",
        tags="json",
        details="json",
    ),
    key=["arn"],
    version=["seq"],
    sensitive=["owner_email", "user_data"],
)
CATALOG = TableSpec(
    "table_catalog",
    columns(
        connector="utf8",
        release_no="int32",
        table_name="utf8",
        parent_table="utf8",
        renamed_from="utf8",
        column_specs=_COLUMN_SPECS_TYPE,
    ),
)
POSTS = TableSpec(
    "forum_posts",
    columns(
        seq="int64",
        sync_time="timestamp",
        post_id="int64",
        post_type="utf8",
        author="utf8",
        posted_at="timestamp",
        title="utf8",
        body_text="utf8",
        url="utf8",
        score="int64",
        parent_id="int64",
        descendants="int64",
        deleted="bool",
        dead="bool",
    ),
    key=["post_id"],
    version=["seq"],
)
POST_FETCHES = TableSpec(
    "post_fetches",
    columns(post_id="int64", attempt="int32", http_status="int32", body="json"),
)
PAGES = TableSpec(
    "api_pages",
    columns(
        endpoint="utf8",
        scope_id="utf8",
        page_token="utf8",
        http_status="int32",
        body="json",
    ),
)
LATER_PAGES = replace(PAGES, name="api_pages_later")
RESPONSES = TableSpec(
    "form_responses",
    columns(
        response_id="utf8",
        form_id="utf8",
        landed_at="timestamp",
        submitted_at="timestamp",
        visible_at="timestamp",
        metadata="json",
        answers="json",
        hidden="json",
    ),
    key=["form_id", "response_id"],
    version=["visible_at"],
)
SHEET_FIELDS = TableSpec(
    "sheet_fields",
    columns(
        field_id="utf8",
        base_id="utf8",
        base_name="utf8",
        sheet_id="utf8",
        sheet_name="utf8",
        field_name="utf8",
        field_type="utf8",
        result_type="utf8",
        decimals="int32",
        symbol="utf8",
        max_rating="int32",
        date_layout="utf8",
        time_layout="utf8",
        zone_name="utf8",
    ),
)
SHEET_RECORDS = TableSpec(
    "sheet_records", columns(record_id="utf8", sheet_id="utf8", cells="json")
)
DOCUMENTS = TableSpec(
    "documents", columns(doc_id="int64", text="utf8", source="utf8"), ["doc_id"]
)


@dataclass(frozen=True)
class Landed:
    """A directory containing one Parquet table, `<name>.parquet`, for each spec above."""

    spark: SparkSession
    folder: str

    def table(self, spec: TableSpec) -> Table:
        reader = self.spark.read.schema(spec.ddl)
        return Table(spec, reader.parquet(f"{self.folder}/{spec.name}.parquet"))

    def stream(self, spec: TableSpec, landing_dir: str | None = None) -> Table:
        """Stream files from `landing_dir` if given, otherwise from the table's own path."""
        # Use a glob because the streaming file source rejects a plain path to a single file.
        table_glob = f"{self.folder}/{{{spec.name}.parquet}}"
        return read_landing(self.spark, landing_dir or table_glob, spec)

    def spread_table(self, spec: TableSpec) -> Table:
        """Read a table, repartitioning small inputs so expensive per-row work uses all cores."""
        return Table(spec, ensure_min_partitions(self.rows(spec)))

    def rows(self, spec: TableSpec) -> DataFrame:
        return self.table(spec).rows

    def declared_tables(self) -> list[TableSpec]:
        """Return the specs of the tables in the message feed."""
        return read_specs(self.rows(DECLARATIONS))

    def stamped_instances(self, spread_out: bool = False) -> Table:
        """Return the `instances` table, with source name and sync time as lineage columns."""
        lineage_renames = {"source_name": SOURCE_NAME, "sync_time": SYNC_TIME}
        extracts = self.spread_table(INSTANCES) if spread_out else self.table(INSTANCES)
        return extracts.rename(lineage_renames).declare(name="instances")

    def feed_loads(
        self, cutoff: datetime | None
    ) -> Iterator[tuple[DataFrame, DataFrame]]:
        """Yield (messages, runs) before `cutoff`, then the rest; or a single load if it is None."""
        messages = self.rows(MESSAGES)
        runs = self.rows(RUNS)
        sync_time = F.col("sync_time")
        load_filters = (
            [sync_time < cutoff, sync_time >= cutoff] if cutoff else [F.lit(True)]
        )
        for in_load in load_filters:
            yield messages.join(
                runs.where(~in_load), "run_id", "left_anti"
            ), runs.where(in_load)


def split_loads(table: Table) -> tuple[Table, Table]:
    """Split a table into rows received before SECOND_LOAD_START and rows received since."""
    in_first_load = F.col("received_at") < SECOND_LOAD_START
    return table.where(in_first_load), table.where(~in_first_load)


def numbered(table: Table, name: str, number: int) -> Table:
    """Add a constant column holding the run or load number."""
    return table.with_column(ColumnSpec(name, "int32"), F.lit(number))


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if given, otherwise a new path in the shared scratch directory."""
    return str(output_dir or new_scratch_path(spark, "output"))


def open_warehouse(spark: SparkSession, output_dir: str | None) -> Warehouse:
    return Warehouse(spark, resolve_output_dir(spark, output_dir))


def select_result_columns(df: DataFrame, *names: str) -> DataFrame:
    """Select a job's result columns, stripping the leading underscore from lineage columns."""
    return df.selectExpr(*(f"{name} AS {name.lstrip('_')}" for name in names))
