"""Build per-run sync summaries with totals and per-table metrics."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from instep.frames import union_all
from instep.functions.templates import render
from instep.model import SOURCE_NAME, SYNC_TIME, ColumnSpec, Table
from instep.plans.destination import Destination
from instep.sources.source import ExtractResult

SUMMARY_TABLE_NAME = "sync_summaries"
RUN_KEY = (SOURCE_NAME, SYNC_TIME, "sync_id")


def build_destination_summaries(
    destination: Destination,
    extracts: Sequence[ExtractResult],
    table_name_map: Mapping[str, str],
    sync_id: str,
) -> Table:
    """Build a destination's summary of each completed run or shard.

    `tables` holds the metrics under the source table names, and `table_names` lists the destination
    table names in the same order. `run_id` is 0 unless the source numbers its runs.
    """

    def get_run_metrics(extract: ExtractResult) -> DataFrame:
        metrics_df = _get_extract_metrics(extract, sync_id)
        shard_num, shard_total = (
            F.lit(value).cast("int") for value in extract.shard or (None, None)
        )
        run_id = (F.col("run_id") if "run_id" in metrics_df.columns else F.lit(0)).cast(
            "bigint"
        )
        return metrics_df.withColumns(
            {"run_id": run_id, "shard_num": shard_num, "shard_total": shard_total}
        )

    run_key = [*RUN_KEY, "run_id"]
    summaries = summarize_metrics(
        union_all(map(get_run_metrics, extracts)),
        [*run_key, "shard_num", "shard_total"],
    )
    group_id = F.lit(None).cast("string")
    if destination.group_template:
        group_id = render(
            destination.group_template, F.col(SYNC_TIME), {"SYNC_ID": F.col("sync_id")}
        )
    labels = {"destination_name": F.lit(destination.name), "sync_group_id": group_id}
    summaries = summaries.with_columns(
        [(ColumnSpec(n), value) for n, value in labels.items()]
    )
    name_lookup = F.map_from_arrays(
        F.lit(list(table_name_map)), F.lit(list(table_name_map.values()))
    )
    destination_names = F.transform("table_names", lambda name: name_lookup[name])
    return summaries.with_values({"table_names": destination_names}).declare(
        key=[*run_key, "destination_name"]
    )


def _get_extract_metrics(extract: ExtractResult, sync_id: str) -> DataFrame:
    """Return the source's reported metrics, falling back to row counts before any transform."""
    if extract.figures is not None:
        return extract.figures
    metric_dfs = [
        table.rows.select(SOURCE_NAME, SYNC_TIME).withColumns(
            {"table_name": F.lit(table.name), "resources": F.lit(1)}
        )
        for table in extract.tables
    ]
    if extract.completed is not None:
        metric_dfs.append(extract.completed.drop("scope"))
    metrics_df = union_all(metric_dfs).dropna(subset=[SOURCE_NAME, SYNC_TIME])
    metrics_df = metrics_df.selectExpr(
        "*", "0L AS errors", "0L AS duration_ms", "true AS listed"
    )
    return metrics_df.withColumn("sync_id", F.lit(sync_id))


def summarize_metrics(metrics_df: DataFrame, run_key: Sequence[str] = RUN_KEY) -> Table:
    """Aggregate metrics into the `sync_summaries` table, keyed by the `run_key` columns.

    Args:
        metrics_df: any number of rows per run and `table_name`, with `resources`, `errors` and
            `duration_ms`. A table with no `listed` rows counts towards the totals only.
    """
    per_table_df = metrics_df.groupBy(*run_key, "table_name").agg(
        F.zeroifnull(F.sum("resources")).alias("resources"),
        F.zeroifnull(F.sum("errors")).alias("errors"),
        F.zeroifnull(F.max("duration_ms")).alias("duration_ms"),
        F.some("listed").alias("listed"),
    )
    table_metrics = F.when(
        F.col("listed"), F.struct("table_name", "resources", "errors", "duration_ms")
    )
    per_run_df = per_table_df.groupBy(*run_key).agg(
        F.sum("resources").alias("resources"),
        F.sum("errors").alias("errors"),
        F.sort_array(F.collect_list(table_metrics)).alias("tables"),
    )
    summaries_df = per_run_df.withColumn("table_names", F.col("tables.table_name"))
    return Table.of(SUMMARY_TABLE_NAME, summaries_df, key=run_key)
